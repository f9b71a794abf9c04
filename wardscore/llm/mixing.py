"""Curriculum-based data mixing, using only built-in Spark functions.

Training runs from position 0 to position 1. A schedule has one row per `source`, with `weights` given at
evenly spaced positions and linearly interpolated. The area under this curve determines how many words
the source contributes. Its documents are put in a deterministic random order, and each is assigned the
position at which the source's cumulative demand reaches the document's midpoint.

A null source is treated as a regular source. Sources missing from the schedule and documents without
words contribute nothing. Duplicate rows count as separate documents; the order of rows with the same
`doc_id` (including null), source and size is unspecified. Documents are never split, so a source deviates
from its target by at most half a document. Empty input produces empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.llm.words import WORD_PATTERN
from wardscore.operators.frames import left_join_null_safe
from wardscore.scratch import materialize

# Decreasing, increasing and peaking at the midpoint, with mean weights of 3, 1 and 2 respectively.
WEIGHT_CURVES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))


@dataclass(frozen=True)
class MixBudget:
    """Word budget for the mix: `share` times the corpus size, with each source capped at `max_epochs` epochs."""

    share: float = 1.5
    max_epochs: float = 2.0


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]] = WEIGHT_CURVES
) -> DataFrame:
    """Assign `curves` round-robin to the sources, sorted by code point with nulls last."""
    curve_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ) % len(curves)
    curve_array = F.array(
        *(F.array(*(F.lit(float(weight)) for weight in curve)) for curve in curves)
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", F.get(curve_array, curve_index))
    )


def _with_cumulative_demand(schedule: DataFrame) -> DataFrame:
    """Validate the schedule and add `demand`, the cumulative trapezoidal integral of `weights` with unit spacing."""
    weights = F.col("weights")
    is_valid = (F.size(weights) >= 2) & F.forall(
        weights, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    error = F.raise_error(
        "a schedule needs one row per source, with two or more finite weights of at least 0"
    )
    curves = schedule.groupBy("source").agg(
        F.count("*").alias("n_rows"),
        F.first(weights.cast("array<double>")).alias("weights"),
    )

    def integrate(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(weights, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return total - (weights[0] + weight) / 2

    validated = F.when(is_valid & (F.col("n_rows") == 1), weights).otherwise(error)
    return curves.select("source", validated.alias("weights")).withColumn(
        "demand", F.transform(weights, integrate)
    )


def _with_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Add `target` by allocating the budget by mean weight and redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in ascending order of cap / weight. Each source yields a candidate
    level (words per unit of weight) assuming all preceding sources are saturated, and the highest level is
    the one that uses up the budget. The unpartitioned windows process only one row per source.
    """
    weight = F.coalesce(F.element_at("demand", -1) / (F.size("demand") - 1), F.lit(0.0))
    cap = F.col("source_size") * float(budget.max_epochs)
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(window) + weight
    )
    level = F.when(
        weight > 0,
        (F.sum("source_size").over(full_window) * float(budget.share) - allocated)
        / remaining_weight,
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def compute_source_targets(
    docs: DataFrame, schedule: DataFrame, size: Column, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `weights`, cumulative `demand` and `target` size."""
    sources = docs.groupBy("source").agg(
        F.sum(F.coalesce(size, F.lit(0))).alias("source_size")
    )
    return _with_targets(
        left_join_null_safe(sources, _with_cumulative_demand(schedule), ["source"]),
        budget,
    )


def _position(fraction: Column) -> Column:
    """Return the position at which a source reaches `fraction` of its total demand.

    Finds the curve segment that contains the position, then solves that segment's quadratic.
    """
    weights = F.col("weights")
    demand = F.col("demand")
    target_area = fraction * F.element_at(demand, -1)
    segment = F.size(F.filter(demand, lambda area: area < target_area)) - 1
    remainder = target_area - F.get(demand, segment)
    w0 = F.get(weights, segment)
    w1 = F.get(weights, segment + 1)
    offset = F.try_divide(
        2 * remainder,
        w0 + F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * remainder, F.lit(0.0))),
    )
    return (segment + F.least(offset, F.lit(1.0))) / (F.size(weights) - 1)


def _assign_positions(
    docs: DataFrame, schedule: DataFrame, size: Column, budget: MixBudget, seed: int
) -> DataFrame:
    """Return each input `row` with its `size`, `source_size`, `target` and the `positions` of its copies.

    Each source is hash-partitioned into about sqrt(N) cells for a corpus of N documents. This limits both
    running sums to about sqrt(N) rows per window partition, even if one source holds the entire corpus.
    """
    n_cells = math.isqrt(docs.count()) + 1
    sized = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        F.coalesce(size, F.lit(0)).alias("size"),
    )
    hashed = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    bucketed = hashed.withColumn(
        "cell", F.struct("source", F.pmod("draw", F.lit(n_cells)).alias("number"))
    )

    cells = materialize(
        bucketed.groupBy("cell").agg(F.sum("size").alias("cell_size")), "mix-cells"
    )
    cells = cells.withColumn("source", F.col("cell.source"))
    targets = compute_source_targets(cells, schedule, F.col("cell_size"), budget)
    cell_start = F.sum("cell_size").over(
        Window.partitionBy("source").orderBy("cell.number")
    ) - F.col("cell_size")
    cell_offsets = left_join_null_safe(
        cells.withColumn("cell_start", cell_start), targets, ["source"]
    ).drop("source")

    cell_window = (
        Window.partitionBy("cell")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed = bucketed.join(materialize(cell_offsets, "mix-starts"), "cell")
    bucketed = bucketed.withColumn(
        "middle",
        F.col("cell_start") + F.sum("size").over(cell_window) - F.col("size") / 2,
    )

    # Reuse the same order in every epoch to maximize the spacing between copies of a document.
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(budget.max_epochs) - 1))
    midpoints = F.transform(
        epochs, lambda epoch: F.col("middle") + epoch * F.col("source_size")
    )
    selected = F.filter(
        midpoints, lambda mid: (F.col("size") > 0) & (mid < F.col("target"))
    )
    return bucketed.withColumn(
        "positions", F.transform(selected, lambda mid: _position(mid / F.col("target")))
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    budget: MixBudget = MixBudget(),
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling plan, with one row per input row.

    Returns `doc_id`, `size`, the source's `source_size` and `target`, `taken`, `source` and `positions`.
    `size` is the document's word or token count, and `taken` is `size` times its number of copies in the mix.
    """
    sampled_size = (F.col("size") * F.size("positions")).alias("taken")
    positioned = _assign_positions(docs, schedule, size, budget, seed)
    return positioned.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "positions"
    )


def mix_documents(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    budget: MixBudget = MixBudget(),
    seed: int = 0,
    position_as: str | None = None,
) -> DataFrame:
    """Return one row per document copy selected by `plan_mix`, range-partitioned and sorted by position.

    The output has the same columns as `docs`, plus a position column named `position_as` if given.
    """
    copies = _assign_positions(docs, schedule, size, budget, seed).select(
        "row", "draw", F.explode("positions").alias("position")
    )
    position_cols = [F.col("position").alias(position_as)] if position_as else []
    return copies.orderBy("position", "draw").select("row.*", *position_cols)


def with_steps(mixed: DataFrame) -> DataFrame:
    """Materialize the output of `mix_documents` and add `step`, a zero-based row index in training order.

    Rows are numbered within each sorted partition, so the running total processes only one row per partition.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    materialized = materialize(mixed.withColumns(id_cols), "mix")
    partition_stats = materialized.groupBy("_range").agg(
        F.count("*").alias("n_rows"), F.min("_place").alias("first")
    )
    offset = (
        F.sum("n_rows").over(Window.orderBy("_range"))
        - F.col("n_rows")
        - F.col("first")
    )
    with_offsets = materialized.join(
        F.broadcast(partition_stats.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.select(
        *mixed.columns, (F.col("_place") + F.col("_shift")).alias("step")
    )
