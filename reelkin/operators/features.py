"""Feature extraction: movie tags, vocabulary and count vectors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.functions import vectors
from reelkin.functions.text import build_tags, content_words, verbatim_tags
from reelkin.model import MIN_MOVIES_PER_TERM, VOCABULARY_SIZE, Model
from reelkin.operators.records import (
    TRAINING_COLUMNS,
    cast_numeric,
    fill_text_nulls,
    last_per_id,
    select_view,
)
from reelkin.schema import CONTENT_COLUMNS
from reelkin.session import materialize


def with_tags(
    movies: DataFrame, stop_words: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Combine description, genre and theme into a ``tags`` array and drop those not in ``keep``."""
    words = content_words(F.col("description"), stop_words)
    tags = build_tags(words, F.col("genre"), F.col("theme"))
    return movies.withColumn("tags", tags).drop(*set(CONTENT_COLUMNS).difference(keep))


def list_tags(movies: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per movie tag, with its ``position`` and ``source`` field."""

    def with_source(tags: Column, source: str) -> Column:
        return F.transform(
            tags, lambda tag: F.struct(tag.alias("tag"), F.lit(source).alias("of"))
        )

    tags = F.concat(
        with_source(content_words(F.col("description"), stop_words), "description"),
        with_source(verbatim_tags(F.col("genre")), "genre"),
        with_source(verbatim_tags(F.col("theme")), "theme"),
    )
    return movies.select("id", F.posexplode(tags)).select(
        "id",
        (F.col("pos") + 1).alias("position"),
        "col.tag",
        F.col("col.of").alias("source"),
    )


def count_tags(tagged_df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute each ``term``'s total ``occurrences`` and document frequency (``movies``).

    Each row is counted ``weight`` times, so -1 retracts it. Prepending a row's distinct tags to its
    full tag list lets one aggregation by term produce both counts, with no shuffle by movie.
    """
    weighted_df = tagged_df.select(
        "tags",
        F.array_distinct("tags").alias("distinct"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    ).withColumn("distinct_count", F.size("distinct"))
    exploded_df = weighted_df.select(
        "weight",
        "distinct_count",
        F.posexplode(F.concat("distinct", "tags")).alias("at", "term"),
    )
    is_distinct = F.col("at") < F.col("distinct_count")
    return exploded_df.groupBy("term").agg(
        F.sum(F.when(is_distinct, 0).otherwise(F.col("weight"))).alias("occurrences"),
        F.sum(F.when(is_distinct, F.col("weight")).otherwise(0)).alias("movies"),
    )


def select_top_terms(
    tag_counts: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_movies: int = MIN_MOVIES_PER_TERM,
) -> DataFrame:
    """Index the ``size`` most frequent terms that appear in at least ``min_movies`` movies.

    Ties are broken by term.
    """
    order = [F.desc("occurrences"), "term"]
    top_terms = (
        tag_counts.filter(F.col("movies") >= min_movies).orderBy(*order).limit(size)
    )
    term_index = F.row_number().over(Window.orderBy(*order)) - 1
    return top_terms.select(
        "term", term_index.alias("term_index"), "occurrences", "movies"
    )


def fit_vocabulary(
    tagged_df: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_movies: int = MIN_MOVIES_PER_TERM,
) -> DataFrame:
    """Fit a vocabulary on the ``tags`` column."""
    return select_top_terms(count_tags(tagged_df), size, min_movies)


def with_ml_counts(tagged_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``counts``, an MLlib vector of the term frequencies in each row's ``tags``."""
    vectorizer = (
        _build_vectorizer(tagged_df.sparkSession, terms)
        .setInputCol("tags")
        .setOutputCol("counts")
    )
    return vectorizer.transform(tagged_df).withMetadata("counts", {})


def count_vectors(tagged_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``tags`` with ``tag_count`` and a ``vector`` of term counts, without a shuffle."""
    counts = F.unwrap_udt("counts")
    new_columns = {
        "tag_count": F.size("tags").cast("long"),
        "vector": vectors.sparse_vector(
            counts["indices"], counts["values"].cast("array<int>")
        ),
    }
    return (
        with_ml_counts(tagged_df, terms).withColumns(new_columns).drop("tags", "counts")
    )


def fit_features(
    tagged_df: DataFrame,
    stop_words: Sequence[str],
    key: str = "id",
    size: int = VOCABULARY_SIZE,
    min_movies: int = MIN_MOVIES_PER_TERM,
    pin: bool = True,
) -> Model:
    """Fit a vocabulary on ``tags`` and build count vectors. Items must be unique by ``key``.

    Other columns are passed through to the features. ``pin`` checkpoints the features, which is
    unnecessary if the caller is about to write them.
    """
    tagged_df = materialize(tagged_df)
    top_terms = fit_vocabulary(tagged_df, size, min_movies)
    terms = top_terms.toArrow().sort_by("term_index")
    vocabulary = tagged_df.sparkSession.createDataFrame(
        terms, top_terms.schema
    ).coalesce(1)
    features = count_vectors(tagged_df, terms["term"].to_pylist())
    return Model(
        key, list(stop_words), vocabulary, materialize(features) if pin else features
    )


def fit_movies(
    landed_df: DataFrame,
    stop_words: Sequence[str],
    extra_columns: Sequence[str] = (),
    pin: bool = True,
) -> Model:
    """Fit features on the latest landed record of each movie, passing through ``extra_columns``."""
    movies = last_per_id(
        landed_df, list(dict.fromkeys([*TRAINING_COLUMNS, *extra_columns]))
    )
    return fit_features(
        with_tags(movies, stop_words, keep=extra_columns), stop_words, pin=pin
    )


def fit_records(records: DataFrame, stop_words: Sequence[str]) -> Model:
    """Fit features with one item per record, keyed by ``seq``, keeping replays and invalid ids.

    Neighbor lists exclude the top-ranked item, so replayed records can recommend one another.
    """
    items = fill_text_nulls(select_view(cast_numeric(records), "training", "seq"))
    return replace(
        fit_features(with_tags(items, stop_words), stop_words, "seq"), exclude="first"
    )


def vectorize(model: Model, movies: DataFrame) -> DataFrame:
    """Build count vectors for unseen movies using the model's vocabulary."""
    return count_vectors(with_tags(movies, model.stop_words), model.terms)


def postings(model: Model) -> DataFrame:
    """Return one row for each term in each item, with its ``term_count``."""
    return (
        model.features.select(model.key, F.inline(vectors.entries(F.col("vector"))))
        .join(F.broadcast(model.vocabulary), "term_index")
        .select(
            model.key,
            "term_index",
            "term",
            F.col("weight").cast("long").alias("term_count"),
        )
    )


def vector_norms(features: DataFrame) -> DataFrame:
    """Replace each vector with its ``kept_tags``, ``terms``, ``squared_norm`` and ``norm``."""
    vector = F.col("vector")
    metrics = {
        "kept_tags": vectors.total_weight(vector).cast("long"),
        "terms": vectors.term_count(vector),
        "squared_norm": vectors.squared_norm(vector).cast("long"),
    }
    return (
        features.withColumns(metrics)
        .withColumn("norm", F.sqrt("squared_norm"))
        .drop("vector")
    )


def weight_by_idf(model: Model) -> Model:
    """Multiply each count by ``ln((N + 1) / (D + 1))``, where D of the N items contain the term."""
    idf = F.ln((model.features.count() + 1) / (F.col("movies") + 1))
    vocabulary = model.vocabulary.withColumn("idf", idf)
    idf_model = replace(model, vocabulary=vocabulary, neighbors=None, neighbor_count=0)
    vector = vectors.reweight(F.col("vector"), idf_model.per_term("idf"))
    return replace(idf_model, features=model.features.withColumn("vector", vector))


def assemble_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Build each key's ``vector`` from ``weight`` rows that are unique by key and ``term_index``.

    The number of rows collected per key is bounded by the vocabulary size.
    """
    entries = F.sort_array(F.collect_list(F.struct("term_index", "weight")))
    vector = vectors.sparse_vector(entries["term_index"], entries["weight"])
    return weights.groupBy(key).agg(vector.alias("vector"))


def _build_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel`` with ``terms`` as its vocabulary.

    Tags contain no spaces, so a space is a safe delimiter and placeholder for an empty vocabulary.
    """
    if not terms:
        return CountVectorizerModel.from_vocabulary([" "], "tags")
    # ``from_vocabulary`` makes two JVM calls per term, which takes seconds.
    java_terms = spark._jvm.java.util.regex.Pattern.compile(" ").split(
        " ".join(terms), -1
    )
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
