"""Exact ranks and percentiles for groups of any size.

`percent_rank` sorts a whole group in one task. This module instead counts rows per distinct value,
takes a running total of those counts, and joins the result back. This scales because ratings and
fixed-point measures have bounded cardinality regardless of row count.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.operators.frames import left_join_null_safe

NullPolicy = Literal["last", "exclude"]


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value: str, *, descending: bool = False
) -> DataFrame:
    """Return rank counts for each group and distinct value, with nulls sorted last.

    `n_equal` counts the rows with that value and `n_before` those sorted strictly before it. `n_rows` is
    the group size and `n_valued` its non-null count.
    """
    group_window = Window.partitionBy(*group_cols)
    sort_order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    running_window = group_window.orderBy(sort_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_equal = F.col("n_equal")
    counts = df.groupBy(*group_cols, value).agg(F.count("*").alias("n_equal"))
    return counts.withColumns(
        {
            "n_before": F.sum(n_equal).over(running_window) - n_equal,
            "n_rows": F.sum(n_equal).over(full_window),
            "n_valued": F.sum(
                F.when(F.col(value).isNotNull(), n_equal).otherwise(0)
            ).over(full_window),
        }
    )


def percentile(n_before: Column, n_ranked: Column) -> Column:
    """Return the percentage of other ranked rows sorted strictly before this one; 0 for a single-row group.

    Dividing only once ensures that equal fractions give equal doubles and integer results are exact.
    """
    return n_before * 100.0 / F.greatest(n_ranked - 1, F.lit(1))


def build_percentile_table(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    *,
    descending: bool = False,
    nulls: NullPolicy = "last",
) -> DataFrame:
    """Build a lookup table of `percentile`, `n_ranked` and `n_rows` for each group and distinct value.

    With `nulls="last"`, nulls tie above all other values. With `"exclude"`, they get a null
    percentile and are not counted in `n_ranked`.
    """
    if nulls not in ("last", "exclude"):
        raise ValueError(f"nulls must be 'last' or 'exclude', not {nulls!r}")
    n_ranked = F.col("n_rows" if nulls == "last" else "n_valued")
    percentile_expr = percentile(F.col("n_before"), n_ranked)
    if nulls == "exclude":
        percentile_expr = F.when(F.col(value).isNotNull(), percentile_expr)
    ranks = compute_value_ranks(df, group_cols, value, descending=descending)
    return ranks.select(
        *group_cols,
        value,
        percentile_expr.alias("percentile"),
        n_ranked.alias("n_ranked"),
        "n_rows",
    )


def with_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    *,
    descending: bool = False,
    nulls: NullPolicy = "last",
) -> DataFrame:
    """Add the columns from `build_percentile_table` to each row of `df`."""
    lookup = build_percentile_table(
        df, group_cols, value, descending=descending, nulls=nulls
    )
    return left_join_null_safe(df, lookup, [*group_cols, value])


def with_midrank_fraction(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Add `share`: the fraction of the group's non-null values that are lower, counting ties as half."""
    fraction = (F.col("n_before") + F.col("n_equal") / 2) / F.col("n_valued")
    ranks = compute_value_ranks(df.dropna(subset=[value]), group_cols, value)
    return left_join_null_safe(
        df,
        ranks.select(*group_cols, value, fraction.alias("share")),
        [*group_cols, value],
    )
