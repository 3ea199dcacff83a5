"""Utilities for converting between Spark's Arrow batches and NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times more memory than the text chunk they are built from.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each. A text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`chunks` to their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in chunks(batch["text"], chunk_bytes)
    )


def make_text_udf(
    kernel: Callable[..., Sequence], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a non-null text column and any extra columns to a struct.

    ``kernel`` receives one chunk of each column and returns one array per field in ``schema``.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        output_chunks = []
        for rows in chunks(columns[0]):
            results = kernel(*(column[rows] for column in columns))
            arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, arrow_fields)
            ]
            output_chunks.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(output_chunks)

    # Mark as nondeterministic so that Spark does not run the UDF twice when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text index of each code point."""
    code_points = np.frombuffer(
        flatten_utf8(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts)
    )


def characters_up_to(code_points: np.ndarray) -> np.ndarray:
    """Return every character up to the maximum of ``code_points``, for building lookup tables."""
    return np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ``data`` as an Arrow binary array whose values are delimited by ``offsets``."""
    byte_offsets = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions, true within each ``[start, start + width)`` window."""
    deltas = np.zeros(length + width, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:length]) > 0
