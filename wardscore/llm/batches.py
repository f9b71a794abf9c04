"""Run NumPy and Arrow kernels over a DataFrame in chunks of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.shipping import ship_package

Kernel = Callable[[pa.RecordBatch], Mapping[str, Sequence]]

# Kernels allocate several arrays with one entry per byte or word. At this size they fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Every row counts as at least this many bytes, which also caps the number of rows per chunk.
_MIN_ROW_BYTES = 1 << 10


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_chunks(
    batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most `chunk_bytes` in `column`. An oversized row gets its own slice."""
    sizes = np.maximum(
        pc.binary_length(batch[column]).fill_null(0).to_numpy(), _MIN_ROW_BYTES
    )
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def map_chunks(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *,
    keep: Sequence[str] = (),
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each chunk to produce the columns in `schema`.

    Input columns in `keep` are prepended to the output, which requires one output row per input row.
    """
    ship_package(df.sparkSession)
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, column, chunk_bytes):
                yield pa.record_batch(
                    {**{name: chunk[name] for name in keep}, **kernel(chunk)},
                    schema=arrow_schema,
                )

    return df.mapInArrow(apply_kernel, output_schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists_by_row(
    values: Sequence, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slice_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), max(len(offsets) - 1, 0), buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 bytes are replaced."""
    data, offsets = flatten_to_bytes(texts)
    content = data.tobytes()
    return [
        content[start:end].decode(errors="replace")
        for start, end in pairwise(offsets.tolist())
    ]
