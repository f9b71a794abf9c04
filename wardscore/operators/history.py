"""Change tracking: snapshot diffs, SCD Type 2 validity intervals and consecutive runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wardscore.operators.frames import left_join_null_safe


def differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether any column differs from the previous row (null-safe), or null for the first row."""
    values = F.struct(*columns)
    return values != F.lag(values).over(window)


def diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Compare two snapshots and return one row per changed key, with both versions as structs `old` and `new`.

    `change` is 'insert', 'delete' or 'update'. For an update, `changed_columns` is a sorted,
    comma-separated list of the `compare_cols` that differ.
    """
    joined = old.select(*keys, F.struct("*").alias("old")).join(
        new.select(*keys, F.struct("*").alias("new")), list(keys), "full"
    )
    changed_cols = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in sorted(compare_cols)
    ]
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changes = joined.withColumns(
        {
            "change": change_type,
            "changed_columns": F.when(
                change_type == "update", F.concat_ws(",", *changed_cols)
            ),
        }
    )
    return changes.filter(~F.col("changed_columns").eqNullSafe(""))


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], time: str, tracked: Sequence[str], chunk: Column
) -> DataFrame:
    """Add `_chunk`, a struct of key and chunk number, and the change flag `_differs`, null for a chunk's first row."""
    chunked = df.withColumn(
        "_chunk", F.struct(F.struct(*keys).alias("key"), chunk.alias("number"))
    )
    return chunked.withColumn(
        "_differs",
        differs_from_previous(tracked, Window.partitionBy("_chunk").orderBy(time)),
    )


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("_key").orderBy("start")


def _summarize_chunks(
    chunked: DataFrame, time: str, tracked: Sequence[str]
) -> DataFrame:
    """Aggregate `_assign_chunks` output to one row per chunk, with `first` and `last` values and change statistics.

    `starts_anew` flags a change from the previous chunk's last values; it is null for a key's first chunk.
    """
    values = F.struct(*tracked)
    changed_at = F.when(F.col("_differs"), F.col(time))
    is_changed = F.col("starts_anew")
    summaries = chunked.groupBy("_chunk").agg(
        F.count("*").alias("n_rows"),
        F.min(time).alias("start"),
        F.min_by(values, time).alias("first"),
        F.max_by(values, time).alias("last"),
        F.count(changed_at).alias("n_changes"),
        F.min(changed_at).alias("first_change"),
        F.max(changed_at).alias("last_change"),
    )
    summaries = summaries.withColumn("_key", F.col("_chunk.key"))
    boundary_change = F.when(is_changed, F.col("start"))
    return summaries.withColumn(
        "starts_anew", F.col("first") != F.lag("last").over(_chunk_window())
    ).withColumns(
        {
            "n_changes": F.col("n_changes") + boundary_change.isNotNull().cast("long"),
            "first_change": F.coalesce(boundary_change, "first_change"),
            "last_change": F.coalesce("last_change", boundary_change),
        }
    )


def change_counts(
    df: DataFrame, keys: Sequence[str], time: str, tracked: Sequence[str], chunk: Column
) -> DataFrame:
    """Return `n_rows`, the `first` and `last` tracked values as structs, `n_changes` and `last_change` per key.

    `df` and `chunk` have the same requirements as in `validity_intervals`.
    """
    summaries = _summarize_chunks(
        _assign_chunks(df, keys, time, tracked, chunk), time, tracked
    )
    totals = summaries.groupBy("_key").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min_by("first", "start").alias("first"),
        F.max_by("last", "start").alias("last"),
        F.sum("n_changes").alias("n_changes"),
        F.max("last_change").alias("last_change"),
    )
    return totals.select("_key.*", "*").drop("_key")


def validity_intervals(
    df: DataFrame, keys: Sequence[str], time: str, tracked: Sequence[str], chunk: Column
) -> DataFrame:
    """Build SCD Type 2 history of the tracked columns, with `version`, `valid_from` and exclusive `valid_to`.

    `df` must have one row per key and non-null time. To avoid sorting a whole key in one task, rows are split by
    `chunk`, which must be non-decreasing in `time`. One summary row per chunk carries state across boundaries.
    """
    chunked = _assign_chunks(df, keys, time, tracked, chunk)
    asc_window = _chunk_window()
    desc_window = asc_window.orderBy(F.desc("start"))
    earlier_chunks, later_chunks = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    boundaries = _summarize_chunks(chunked, time, tracked).select(
        "_chunk",
        F.coalesce("starts_anew", F.lit(True)).alias("_opens"),
        F.coalesce(F.sum("n_changes").over(earlier_chunks) + 1, F.lit(0)).alias(
            "_versions_before"
        ),
        F.min("first_change").over(later_chunks).alias("_next_change"),
    )
    version_starts = chunked.join(boundaries, "_chunk").filter(
        F.coalesce("_differs", "_opens")
    )
    within_chunk = Window.partitionBy("_chunk").orderBy(time)
    return version_starts.select(
        *df.columns,
        (F.col("_versions_before") + F.row_number().over(within_chunk))
        .cast("int")
        .alias("version"),
        F.col(time).alias("valid_from"),
        F.coalesce(F.lead(time).over(within_chunk), "_next_change").alias("valid_to"),
    )


def with_next_match(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    condition: Column,
    chunk: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the key's smallest `order_col` value, at or after this row, where `condition` holds.

    To avoid sorting a whole key in one task, rows are split by `chunk`, which must be non-decreasing in
    `order_col`. One summary row per chunk propagates matches across boundaries.
    """
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    within_chunk = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.desc(order_col))
        .rowsBetween(*running_frame)
    )
    later_chunks = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    chunked = df.withColumns(
        {"_chunk": chunk, "_match": F.when(condition, F.col(order_col))}
    )
    first_matches = chunked.groupBy(*keys, "_chunk").agg(
        F.min("_match").alias("_match")
    )
    later_chunk_matches = first_matches.select(
        *keys, "_chunk", F.min("_match").over(later_chunks).alias("_beyond")
    )
    same_chunk_matches = chunked.withColumn(
        "_nearby", F.min("_match").over(within_chunk)
    )
    joined = left_join_null_safe(
        same_chunk_matches, later_chunk_matches, [*keys, "_chunk"]
    )
    return joined.select(
        *df.columns, F.coalesce("_nearby", "_beyond").alias(output_col)
    )
