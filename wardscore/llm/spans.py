"""Utilities for text spans: half-open ranges [`start`, `end`) of zero-based code point offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.llm.batches import lists_by_row, map_chunks, to_python_strings

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group spans into one list per row. `row_indices` gives each span's row and must be sorted ascending."""
    return lists_by_row(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        row_indices,
        n_rows,
    )


def _merge_spans(spans: pa.ListArray) -> pa.ListArray:
    """Merge overlapping or adjacent spans. Rows are offset into disjoint ranges so one pass handles them all."""
    row_offsets = pc.list_parent_indices(spans).to_numpy() << 32
    starts, ends = (
        np.sort(row_offsets + spans.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    is_new_span = starts > np.concatenate([[-1], ends])[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return span_lists(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, len(spans))


def _text_outside_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends, strict=True))


def _remove_chunk_spans(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
    texts = chunk["text"]
    spans = _merge_spans(chunk["spans"])
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    cleaned = list(
        map(
            _text_outside_spans,
            to_python_strings(texts.filter(has_spans)),
            spans.filter(has_spans).to_pylist(),
        )
    )
    return {
        "text": pc.replace_with_mask(texts, has_spans, pa.array(cleaned, texts.type)),
        "spans": spans,
    }


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove the `spans` from each `text`. Spans may overlap or be null, and are returned merged and sorted."""
    passthrough_cols = [name for name in df.columns if name not in ("text", "spans")]
    return map_chunks(
        df,
        _remove_chunk_spans,
        f"text string, spans {SPANS_TYPE}",
        keep=passthrough_cols,
    )


def pack_row_without_text() -> Column:
    """Pack all columns into a struct to avoid name collisions. `text` is set to null as it is passed separately."""
    return F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")


def unpack_rows_with_text(df: DataFrame) -> DataFrame:
    """Unpack the struct built by `pack_row_without_text`, restoring its text from the `text` column."""
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )
