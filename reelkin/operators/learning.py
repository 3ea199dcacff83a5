"""Genre classification, rating regression, clustering and topic modeling on movie text.

No movie is scored by a model trained on its own label: genres use leave-one-out and ratings use
k-fold cross-validation. All predictions and reported metrics are therefore out-of-sample.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.text import content_words, empty_as_null, main_genre
from reelkin.functions.vectors import sparse_vector
from reelkin.operators.features import (
    count_tags,
    fit_vocabulary,
    with_ml_counts,
    with_tags,
)
from reelkin.operators.joins import lookup
from reelkin.operators.records import has_rows, union_batches
from reelkin.operators.topic_model import fit_topics, with_topic_distributions
from reelkin.session import (
    MAX_TASKS,
    core_count,
    materialize,
    materialize_as_table,
    run_concurrently,
)

NUM_FOLDS = 4
MAX_RATING = 5.0
GENRE_SMOOTHING = 0.1
# Broadcast the words with the largest join fan-out, up to these limits on words and count entries.
MAX_BROADCAST_WORDS = 50_000
BROADCAST_COUNTS = 2_000_000
# Approximate limit on the sums held by one task, which keeps one per (movie, genre) pair.
SUMS_PER_TASK = 4_000_000
# Feature hashing dimensions, which keep the model sizes fixed.
RATING_FEATURES = 1 << 16
TOPIC_FEATURES = 1 << 14
# Each task emits a full topic count matrix, which is only worthwhile with at least this many movies.
MIN_TOPIC_TASK_MOVIES = 1000
MAX_TOPIC_TASK_MOVIES = 200_000

log = logging.getLogger(__name__)


def predict_genre(movies: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each movie's main genre as ``label`` and the genre ``predicted`` from its description.

    A movie that shares no words with another labelled movie falls back to the most frequent label
    among the other movies.
    """
    words = content_words(F.col("description"), stop_words).alias("words")
    examples = materialize(
        movies.select("id", main_genre(F.col("genre")).alias("label"), words)
    )
    genre_stats = examples.dropna(subset="label").groupBy(F.col("label").alias("genre"))
    genre_stats = genre_stats.agg(
        F.count("*").alias("movies"), F.sum(F.size("words")).alias("genre_length")
    )
    genre_stats = materialize_as_table(genre_stats)

    # With one movie left out, the most frequent genre is always one of the overall top two.
    fallback = [
        F.struct(
            F.col("label").eqNullSafe(genre).cast("long") - count,
            F.lit(genre).alias("genre"),
        )
        for genre, count, _ in genre_stats.orderBy(F.desc("movies"), "genre").take(2)
    ]
    fallback = F.array_min(
        F.array(*fallback).cast("array<struct<lack long, genre string>>")
    )
    predicted = F.coalesce("predicted", F.when(fallback["lack"] < 0, fallback["genre"]))
    predictions = examples.join(
        _predict_naive_bayes(examples, genre_stats), "id", "left"
    )
    predictions = materialize(
        predictions.select("id", "label", predicted.alias("predicted"))
    )
    log.info(
        "Genre accuracy %s held out; the commonest genre has %s",
        *genre_accuracy(predictions),
    )
    return predictions


def genre_accuracy(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return the model accuracy and the majority-class baseline accuracy on labelled movies."""
    correct = F.count_if(F.col("label") == F.col("predicted")).alias("right")
    counts = (
        predictions.dropna(subset="label")
        .groupBy("label")
        .agg(correct, F.count("*").alias("n"))
    )
    return tuple(
        counts.agg(F.sum("right") / F.sum("n"), F.max("n") / F.sum("n")).first()
    )


def predict_rating(
    movies: DataFrame, stop_words: Sequence[str], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each movie's ``rating`` and the value ``predicted`` from its tags by ridge regression."""
    tagged = with_tags(movies, stop_words).withColumnRenamed("rating", "label")
    term_counts = materialize(_hash_terms(tagged, RATING_FEATURES))
    examples = Normalizer(inputCol="counts", outputCol="features").transform(
        term_counts
    )

    def fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        train_df = train_df.withColumn("label", _clip_rating(F.col("label")))
        count, mean, stddev = train_df.agg(
            F.count("*"), F.avg("label"), F.std("label")
        ).first()
        if not stddev:
            return test_df.withColumn("predicted", F.lit(mean).cast("double"))
        # MLlib divides the loss by the row count and the penalty by the label standard deviation.
        # Standardization would leave rare terms almost unregularized, overfitting single ratings.
        ridge = LinearRegression(
            regParam=stddev / count,
            standardization=False,
            solver="l-bfgs",
            maxIter=25,
            tol=1e-3,
        )
        return ridge.setPredictionCol("predicted").fit(train_df).transform(test_df)

    predictions = _cross_fit(examples, fit_and_predict, num_folds).select(
        "id",
        F.col("label").alias("rating"),
        _clip_rating(F.col("predicted")).alias("predicted"),
    )
    log.info(
        "Rating error %s held out; the mean rating has %s", *rating_rmse(predictions)
    )
    return predictions


def rating_rmse(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return the RMSE of the predictions and of the mean-rating baseline."""
    rmse = F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2))
    return tuple(predictions.agg(rmse, F.stddev_pop("rating")).first())


def cluster_movies(
    movies: DataFrame, stop_words: Sequence[str], count: int = 20
) -> DataFrame:
    """Return the k-means ``cluster_id`` and ``cluster_size`` per ``id``, null for zero vectors."""
    term_counts = _count_terms(with_tags(movies, stop_words).select("id", "tags"))
    has_terms = F.size(F.unwrap_udt("counts")["indices"]) > 0
    normalized = Normalizer(inputCol="counts", outputCol="features").transform(
        term_counts.filter(has_terms)
    )
    assignments = term_counts.filter(~has_terms).select(
        "id", F.lit(None).cast("int").alias("cluster_id")
    )
    if has_rows(normalized):
        model = KMeans(k=count, distanceMeasure="cosine", maxIter=10, seed=1).fit(
            normalized
        )
        assignments = materialize(
            assignments.union(model.transform(normalized).select("id", "prediction"))
        )
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    joined = assignments.join(F.broadcast(cluster_sizes), "cluster_id", "left")
    return joined.select("id", "cluster_id", "cluster_size")


def description_topics(
    movies: DataFrame,
    stop_words: Sequence[str],
    topics: int = 20,
    words_per_topic: int = 8,
    iterations: int = 20,
) -> DataFrame:
    """Return each movie's ``weight`` for every ``topic``, with the topic's ``top_words``.

    ``stands_in`` flags the dominant topic of a movie that has words but no theme. Words are
    IDF-weighted so that frequent ones do not dominate every topic. A word that appears in only one
    movie carries no topic information and gets weight 0.
    """
    words = content_words(F.col("description"), stop_words).alias("tags")
    no_theme = empty_as_null(F.col("theme")).isNull().alias("no_theme")
    tokenized = materialize(movies.select("id", no_theme, words))
    vocabulary = materialize(count_tags(tokenized))
    if not has_rows(vocabulary.filter(F.col("movies") > 1)):
        schema = (
            "id long, topic int, weight double, top_words string, stands_in boolean"
        )
        return movies.sparkSession.createDataFrame([], schema)

    term_counts = _hash_terms(tokenized, TOPIC_FEATURES)
    idf_model = IDF(minDocFreq=2, inputCol="counts", outputCol="features").fit(
        term_counts
    )
    tfidf = F.unwrap_udt("features")
    vector = sparse_vector(tfidf["indices"], tfidf["values"]).alias("vector")
    documents = idf_model.transform(term_counts).select("id", "no_theme", vector)
    num_cores = core_count(movies.sparkSession)
    tasks_per_core = 1 + idf_model.numDocs // (num_cores * MAX_TOPIC_TASK_MOVIES)
    num_partitions = min(
        tasks_per_core * num_cores, 1 + idf_model.numDocs // MIN_TOPIC_TASK_MOVIES
    )
    documents = materialize(documents.repartition(num_partitions))
    topic_matrix = fit_topics(documents, TOPIC_FEATURES, topics, iterations)
    top_features = (
        (-topic_matrix.T).argsort(kind="stable")[:, :words_per_topic].tolist()
    )
    names = _feature_names(
        vocabulary, {feature for features in top_features for feature in features}
    )
    top_words = F.lit(
        [
            " ".join(names[i] for i in features if i in names)
            for features in top_features
        ]
    )
    distributions = with_topic_distributions(documents, topic_matrix)
    dominant_topic = F.when(
        F.array_max("mix") > 0, F.array_position("mix", F.array_max("mix")) - 1
    )
    # A non-outer explode would add a filter on the distribution and so run inference twice.
    weights = distributions.withColumn("leading", dominant_topic).select(
        "id", "no_theme", "leading", F.posexplode_outer("mix").alias("topic", "weight")
    )
    return weights.select(
        "id",
        "topic",
        "weight",
        top_words[F.col("topic")].alias("top_words"),
        (F.col("no_theme") & F.col("topic").eqNullSafe(F.col("leading"))).alias(
            "stands_in"
        ),
    )


def _predict_naive_bayes(examples: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """Predict with leave-one-out naive Bayes, among the genres that share a word with each movie.

    The model is a table of counts by genre and word, so neither has a cardinality limit. Words are
    partitioned by movie before being exploded by genre, so the exploded rows are never shuffled.
    """
    word_counts = examples.withColumn("length", F.size("words"))
    word_counts = word_counts.select(
        "id", "label", "length", F.explode("words").alias("word")
    )
    word_counts = materialize_as_table(
        word_counts.groupBy(word_counts.columns).agg(F.count("*").alias("uses"))
    )
    genre_word_counts = word_counts.dropna(subset="label").groupBy(
        F.col("label").alias("genre"), "word"
    )
    genre_word_counts = materialize_as_table(
        genre_word_counts.agg(F.sum("uses").alias("genre_uses"))
    )
    total_smoothing = GENRE_SMOOTHING * word_counts.select("word").distinct().count()
    genre_entries = F.collect_list(
        F.struct("genre", "genre_uses", "movies", "genre_length")
    )
    model = lookup(genre_word_counts, genre_stats, "genre", "inner").groupBy("word")
    model = model.agg(
        genre_entries.alias("genres"),
        (F.count("*") * F.sum("genre_uses")).alias("work"),
    )
    num_partitions = max(
        core_count(word_counts.sparkSession),
        examples.count() * genre_stats.count() // SUMS_PER_TASK,
    )

    def leave_one_out(total_column: str, contribution: Column) -> Column:
        return F.col(total_column) - F.when(
            F.col("label") == F.col("genre"), contribution
        ).otherwise(0)

    doc_length = F.col("length")
    train_count = leave_one_out("genre_uses", F.col("uses"))
    unseen_log_prob = F.ln(
        GENRE_SMOOTHING / (leave_one_out("genre_length", doc_length) + total_smoothing)
    )
    base_log_prob = (
        F.ln(leave_one_out("movies", F.lit(1))) + doc_length * unseen_log_prob
    )
    log_prob_gain = F.col("uses") * F.log1p(train_count / GENRE_SMOOTHING)
    matches = _join_word_genres(
        word_counts, materialize_as_table(model), min(num_partitions, MAX_TASKS)
    ).filter(train_count > 0)
    cost = F.round(-F.first(base_log_prob) - F.sum(log_prob_gain), 9).alias("cost")
    costs = matches.groupBy("id", "genre").agg(cost)
    return costs.groupBy("id").agg(
        F.min(F.struct("cost", "genre"))["genre"].alias("predicted")
    )


def _join_word_genres(
    uses: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Join word counts to the model, giving one row per (movie, word, genre), partitioned by movie."""
    order = [F.desc("work"), "word"]
    hot_words = model.select("word", "work", F.size("genres").alias("size"))
    hot_words = hot_words.orderBy(*order).limit(MAX_BROADCAST_WORDS)
    within_limit = F.sum("size").over(Window.orderBy(*order)) <= BROADCAST_COUNTS
    broadcast_keys = F.broadcast(
        materialize(
            hot_words.withColumn("fits", within_limit).filter("fits").select("word")
        )
    )
    broadcast_model = model.join(broadcast_keys, "word", "semi").select(
        "word", F.col("genres").alias("common")
    )

    non_broadcast_dfs = (
        df.join(broadcast_keys, "word", "anti") for df in (uses, model.drop("work"))
    )
    joined = lookup(*non_broadcast_dfs, "word", "inner")
    joined = joined.unionByName(
        uses.join(broadcast_keys, "word", "semi"), allowMissingColumns=True
    )
    joined = joined.repartition(num_partitions, "id").join(
        F.broadcast(broadcast_model), "word", "left"
    )
    return joined.select(
        "id", "label", "length", "uses", F.inline(F.coalesce("common", "genres"))
    )


def _hash_terms(tagged: DataFrame, features: int) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=features, inputCol="tags", outputCol="counts")
    return hashing_tf.transform(tagged).drop("tags")


def _feature_names(vocabulary: DataFrame, features: set[int]) -> dict[int, str]:
    """Map a small set of topic feature indices to the most frequent term that hashes to each."""
    hashed = _hash_terms(vocabulary.withColumn("tags", F.array("term")), TOPIC_FEATURES)
    feature_index = F.unwrap_udt("counts")["indices"][0]
    top_term = F.min(F.struct(-F.col("occurrences"), "term"))["term"]
    return dict(
        hashed.filter(feature_index.isin(features))
        .groupBy(feature_index)
        .agg(top_term)
        .collect()
    )


def _clip_rating(rating: Column) -> Column:
    return (
        F.when(rating < 0, 0.0).when(rating > MAX_RATING, MAX_RATING).otherwise(rating)
    )


def _count_terms(tagged: DataFrame) -> DataFrame:
    """Replace ``tags`` with an MLlib ``counts`` vector, using a vocabulary fitted on the input."""
    tagged = materialize(tagged)
    return materialize(
        with_ml_counts(tagged, _collect_terms(fit_vocabulary(tagged))).drop("tags")
    )


def _collect_terms(vocabulary: DataFrame) -> list[str]:
    return vocabulary.toArrow().sort_by("term_index")["term"].to_pylist()


def _cross_fit(
    examples: DataFrame,
    fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame],
    num_folds: int,
) -> DataFrame:
    """Predict each fold from the labelled rows of the other folds. Folds train concurrently."""
    fold = F.pmod(F.xxhash64("id"), num_folds)

    def predict_fold(fold_index: int) -> DataFrame:
        train_df = examples.filter((fold != fold_index) & F.col("label").isNotNull())
        predictions = fit_and_predict(train_df, examples.filter(fold == fold_index))
        return predictions.select("id", "label", "predicted")

    jobs = (partial(predict_fold, fold_index) for fold_index in range(num_folds))
    return materialize(union_batches(*run_concurrently(examples.sparkSession, *jobs)))
