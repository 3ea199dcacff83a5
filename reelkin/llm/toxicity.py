"""A convolutional toxicity classifier (Kim 2014) with per-language decision thresholds.

A word's embedding is the sum of the hashed embeddings of the word and its stems of several lengths,
so the model generalizes to unseen inflections. Filters of several widths are convolved over the
whole text and max-pooled into a logistic output, so an insult has the same effect regardless of
text length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.arrays import make_text_udf
from reelkin.llm.corpus import (
    join_narrow,
    unused_column_prefix,
    sanitized_text,
    with_struct_fields,
)
from reelkin.llm.training import (
    Adam,
    SampleLimits,
    draw_sample,
    minibatches,
    map_text_chunks,
    sigmoid,
)
from reelkin.llm.words import fold_words

DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DEFAULT_THRESHOLD = 0.5
# A language needs this many toxic and this many non-toxic rows to get a calibrated threshold.
MIN_CALIBRATION_ROWS = 10

_STEM_BYTES = (4, 6, 8)
_MIN_TEXTS_PER_BUCKET = 2
_SPAN = max(WIDTHS)
_WORDS_PER_CHUNK = 1 << 15
_STEPS = 600
_BATCH = 16
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.02
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """CNN weights. Only hash ``buckets`` seen in training have an embedding; row 0 is all zeros.

    Each row of ``filters`` is zero-padded to the maximum filter width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's per-word indices into ``embeddings``, padded for the convolution."""
        hashes, offsets = _hash_word_features(texts)
        indices = pc.index_in(hashes.ravel(), pa.array(self.buckets))
        indices = (indices.fill_null(-1).to_numpy() + 1).reshape(hashes.shape)
        padding = np.zeros((_SPAN, indices.shape[1]), indices.dtype)
        return [
            np.concatenate([indices[start:end], padding])
            for start, end in pairwise(offsets)
        ]

    def windows(self, embedding_idx: np.ndarray) -> np.ndarray:
        """Return the concatenated word embeddings for each sliding window."""
        word_vectors = sum(
            self.embeddings.take(column, axis=0) for column in embedding_idx.T
        )
        return np.hstack(
            [
                word_vectors[shift:][: len(word_vectors) - _SPAN + 1]
                for shift in range(_SPAN)
            ]
        )

    def forward(
        self, embedding_idx: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a text's logit, the max-pooled activations, and their argmax word positions."""
        pooled = np.zeros(len(self.filters))
        max_positions = np.zeros(len(self.filters), int)
        for start in range(0, len(embedding_idx) - _SPAN + 1, _WORDS_PER_CHUNK):
            activations = (
                self.filters
                @ self.windows(embedding_idx[start:][: _WORDS_PER_CHUNK + _SPAN - 1]).T
            )
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = (
                activations[np.arange(len(chunk_argmax)), chunk_argmax]
                + self.filter_bias
            )
            max_positions = np.where(
                chunk_max > pooled, start + chunk_argmax, max_positions
            )
            pooled = np.maximum(pooled, chunk_max)
        return pooled @ self.output + self.output_bias[0], pooled, max_positions


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train the classifier on a sample of the labelled ``docs``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, and a
    text with both labels counts in both classes. With no labels, every text scores below the
    default threshold.
    """
    sample = draw_sample(docs, "toxic", limits, labels)
    is_toxic = sample.labels > 0
    rng = np.random.default_rng(0)
    model = _initialize_model(sample.texts, is_toxic, rng)
    if encoded_texts := map_text_chunks(sample.texts, model.rows):
        _train(
            model, encoded_texts, is_toxic, sample.weights / sample.weights.mean(), rng
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column: the probability that a row is toxic, based only on its full text.

    Null, empty and wordless texts get the same score as a text of out-of-vocabulary words.
    Rows are scored independently, including duplicates, and empty input returns no rows. An
    existing ``score`` column is replaced, and all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        logits = [
            model.forward(embedding_idx)[0] for embedding_idx in model.rows(texts)
        ]
        return [sigmoid(np.array(logits)).round(9)]

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double")(sanitized_text())
    )


def calibrate_thresholds(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.01, that maximizes F1 on labelled rows.

    Ties are broken by distance to the default, then by the lower threshold. Null languages and
    languages with too few labels are omitted.
    """
    labels_df = labels.select("doc_id", (F.col("toxic") > 0).alias("toxic")).distinct()
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts_df = (
        scored_df.select("doc_id", "lang", score_bin).join(labels_df, "doc_id").dropna()
    )
    counts_df = counts_df.groupBy("lang", "step", "toxic").count()
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))

    def count_where(condition: Column) -> Column:
        return F.sum(F.col("count") * condition.cast("long"))

    is_toxic = F.col("toxic")
    is_flagged = F.col("step") >= F.col("cut")
    metrics_df = counts_df.withColumn("cut", cutoffs).groupBy("lang", "cut")
    metrics_df = metrics_df.agg(
        F.try_divide(
            2 * count_where(is_toxic & is_flagged),
            count_where(is_toxic) + count_where(is_flagged),
        ).alias("f1"),
        F.least(count_where(is_toxic), count_where(~is_toxic)).alias("evidence"),
    )
    distance_to_default = F.abs(F.col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("f1"), distance_to_default, "cut")
    )
    ranked_df = metrics_df.filter(F.col("evidence") >= MIN_CALIBRATION_ROWS).withColumn(
        "rank", rank
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    return ranked_df.filter("rank = 1").select("lang", threshold.alias("threshold"))


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default) and a ``flagged`` column."""
    key_name = unused_column_prefix(scored_df)
    join_key = F.xxhash64("lang")
    keyed_df = scored_df.drop("threshold").withColumn(key_name, join_key)
    joined_df = join_narrow(
        keyed_df,
        thresholds_df.select(join_key.alias(key_name), "threshold"),
        key_name,
        "left",
    )
    joined_df = joined_df.drop(key_name).fillna(DEFAULT_THRESHOLD, "threshold")
    return joined_df.withColumn("flagged", F.col("score") >= F.col("threshold"))


def _hash_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes of each word and its stems, and the word offsets of each text."""
    words = fold_words(texts)
    stems = (words.hashes(size) + np.uint64(size) for size in _STEM_BYTES)
    return np.column_stack([words.hashes(), *stems]).astype(np.uint32), words.bounds


def _bucket_document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    def get_distinct_buckets(chunk: pa.Array) -> list[np.ndarray]:
        hashes, offsets = _hash_word_features(chunk)
        return [
            np.unique_counts(hashes[start:end]).values
            for start, end in pairwise(offsets)
        ]

    buckets = np.concatenate(
        [np.zeros(0, np.uint32), *map_text_chunks(texts, get_distinct_buckets)]
    )
    return np.unique(buckets, return_counts=True)


def _initialize_model(
    texts: pa.Array, is_toxic: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Initialize from counts (Li et al. 2017), since max pooling only trains the words it selects.

    The first embedding dimension is a conservative estimate of how overrepresented the bucket is in
    toxic texts, and the first filter of each width is initialized to detect that dimension.
    """
    buckets, doc_freq = _bucket_document_frequencies(texts)
    toxic_buckets, counts = _bucket_document_frequencies(texts.filter(is_toxic))
    toxic_doc_freq = np.bincount(
        np.searchsorted(buckets, toxic_buckets), counts, len(buckets)
    )
    neg_counts = doc_freq - toxic_doc_freq + 1
    pos_counts = toxic_doc_freq + 1
    log_ratio = np.log(pos_counts / (is_toxic.sum() + 1)) - np.log(
        neg_counts / ((~is_toxic).sum() + 1)
    )
    shrunk_log_ratio = np.maximum(log_ratio - 2 / np.sqrt(pos_counts), 0)
    is_frequent = doc_freq >= _MIN_TEXTS_PER_BUCKET

    embeddings = rng.normal(0, 0.05, (is_frequent.sum() + 1, DIMENSIONS))
    embeddings[0], embeddings[1:, 0] = 0, shrunk_log_ratio[is_frequent] / 2
    filters = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS_PER_WIDTH, _SPAN * DIMENSIONS))
    output = rng.normal(0, 0.1, len(filters))
    filters[::FILTERS_PER_WIDTH, 0], output[::FILTERS_PER_WIDTH] = 1, 1
    filters *= _filter_masks()
    parameters = embeddings, filters, np.zeros(len(filters)), output, np.full(1, -4)
    return ToxicityModel(
        buckets[is_frequent], *(param.astype(np.float32) for param in parameters)
    )


def _filter_masks() -> np.ndarray:
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(_SPAN * DIMENSIONS) < widths[:, None] * DIMENSIONS


def _train(
    model: ToxicityModel,
    encoded_texts: list[np.ndarray],
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    rng: np.random.Generator,
) -> None:
    parameters = [model.filters, model.filter_bias, model.output, model.output_bias]
    optimizer = Adam(parameters, _LEARNING_RATE)
    masks = _filter_masks()
    for batch in minibatches(len(encoded_texts), _BATCH, _STEPS, rng):
        gradients = []
        for text_idx in batch:
            logit, pooled, max_positions = model.forward(encoded_texts[text_idx])
            logit_grad = (sigmoid(logit) - is_toxic[text_idx]) * sample_weights[
                text_idx
            ]
            conv_grad = logit_grad * model.output * (pooled > 0)
            embedding_idx = encoded_texts[text_idx][
                max_positions[:, None] + np.arange(_SPAN)
            ]
            inputs = (
                model.embeddings[embedding_idx].sum(axis=2).reshape(model.filters.shape)
            )
            gradients.append(
                (
                    conv_grad[:, None] * inputs * masks,
                    conv_grad,
                    logit_grad * pooled,
                    logit_grad,
                )
            )
            embedding_grad = (conv_grad[:, None] * model.filters).reshape(
                len(conv_grad), _SPAN, 1, DIMENSIONS
            )
            np.subtract.at(
                model.embeddings, embedding_idx, _EMBEDDING_RATE * embedding_grad
            )
            model.embeddings[0] = 0
        optimizer.step(
            [np.mean(param_grads, axis=0) for param_grads in zip(*gradients)]
        )
