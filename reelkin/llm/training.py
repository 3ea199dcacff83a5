"""Size-limited sampling of labelled texts and numerical helpers for training classifiers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import chunks
from reelkin.llm.corpus import sanitized_text
from reelkin.session import materialize

MAX_CLASSES = 512


class SampleLimits(NamedTuple):
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 6000
    bytes: int = 32 << 20


class Sample(NamedTuple):
    """Untruncated texts with their labels and weights (the inverse sampling rate of each class)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_sample(
    docs: DataFrame,
    label_col: str,
    limits: SampleLimits,
    labels: DataFrame | None = None,
) -> Sample:
    """Draw a stratified sample of distinct texts, roughly balanced across non-null labels.

    ``label_col`` is read from ``docs``, or from ``labels`` joined on ``doc_id`` if given. Texts are
    sampled by hash, so the result is independent of partitioning and row order. Only hashes are
    shuffled.
    """
    text_hash = F.xxhash64(sanitized_text()).alias("draw")
    text_bytes = F.octet_length(sanitized_text()).alias("size")
    if labels is None:
        index_df = docs.select(text_hash, text_bytes, F.col(label_col).alias("label"))
    else:
        labels_df = labels.select("doc_id", F.col(label_col).alias("label")).distinct()
        index_df = (
            docs.select("doc_id", text_hash, text_bytes)
            .join(labels_df, "doc_id")
            .drop("doc_id")
        )
    index_df = materialize(
        index_df.dropna().where(F.col("size") <= limits.bytes).distinct()
    )

    class_counts = dict(index_df.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"'{label_col}' has more than {MAX_CLASSES} values.")
    if not class_counts:
        return Sample(pa.array([], pa.string()), np.zeros(0), np.zeros(0))

    class_count_map = F.create_map(
        *(F.lit(item) for entry in class_counts.items() for item in entry)
    )
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * class_count_map[F.col("label")]
    candidates_df = index_df.where(approx_rank <= limits.rows).orderBy(
        approx_rank, "draw", "label"
    )
    sample_pdf = candidates_df.limit(limits.rows).toArrow().to_pandas()
    sample_pdf = sample_pdf[sample_pdf["size"].cumsum() <= limits.bytes]

    sample_keys_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"draw": sample_pdf["draw"]}))
    )
    texts_by_hash = dict(
        docs.select(text_hash, sanitized_text())
        .join(sample_keys_df, "draw", "semi")
        .distinct()
        .collect()
    )
    weights = sample_pdf["label"].map(class_counts) / sample_pdf.groupby("label")[
        "draw"
    ].transform("size")
    return Sample(
        pa.array([texts_by_hash[key] for key in sample_pdf["draw"]], pa.string()),
        sample_pdf["label"].to_numpy(),
        weights.to_numpy(float),
    )


def map_text_chunks(texts: pa.Array, func: Callable[[pa.Array], list]) -> list:
    """Apply ``func`` to ``texts`` in chunks and concatenate the per-text results."""
    return [result for rows in chunks(texts) for result in func(texts[rows])]


def minibatches(
    num_rows: int, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``num_steps`` batches of indices into ``num_rows`` rows, reshuffling every epoch."""
    pending = np.zeros(0, int)
    for _ in range(num_steps if num_rows else 0):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(num_rows)])
        yield pending[:batch_size]
        pending = pending[batch_size:]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimizer with decoupled weight decay (AdamW, Loshchilov and Hutter 2019)."""

    def __init__(
        self,
        parameters: list[np.ndarray],
        learning_rate: float,
        weight_decay: float = 0.0,
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._decay = weight_decay
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Perform one optimization step. ``gradients`` must be in the same order as the parameters."""
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
                + self._rate * self._decay * param
            )
