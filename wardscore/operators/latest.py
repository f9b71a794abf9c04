"""Deduplication and top-k selection per group without shuffling entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by `order_by`, then by the other columns from left to right.

    Nulls sort lowest. Every column is compared, so the result is independent of input row order.
    Partial aggregation runs before the shuffle, so a hot key sends one row per input partition.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return latest.select(
        [name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their 1-based `position`.

    Spark applies the limit before and after the shuffle, so a large group sends at most `k` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
