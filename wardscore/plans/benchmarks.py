"""Peer benchmarks: each hospital's percentile rank within its peer group, from 0 (worst) to 100 (best)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import HOSPITAL_ID
from wardscore.operators.frames import left_join_null_safe
from wardscore.operators.latest import latest_per_key, top_per_group
from wardscore.operators.ranking import (
    NullPolicy,
    build_percentile_table,
    with_percentile,
)
from wardscore.plans.scorecard import (
    LOWER_IS_BETTER,
    OVERALL_EXPERIENCE,
    READMISSION_RATE,
    direction_adjusted_value,
    unpivot_metrics,
)

PEER_GROUP_KEYS = ("state", "hospital_type")
SIZE_BAND_PEER_GROUP_KEYS = (*PEER_GROUP_KEYS, "bed_count_band")

# Percentiles from smaller peer groups are too unreliable for leaderboards.
MIN_PEERS = 10

# Maps each ranked scorecard column to its output percentile column.
RATING_PERCENTILE = {"overall_rating": "overall_rating_pctile"}
ALL_PERCENTILES = {
    **RATING_PERCENTILE,
    READMISSION_RATE.column: "readmission_rate_pctile",
    OVERALL_EXPERIENCE.column: "patient_experience_pctile",
}

# Scorecard columns included in the rating benchmarks.
HOSPITAL_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "state",
    "hospital_type",
    "overall_rating",
    "year",
)

# Minimum bed count for each size band.
SIZE_BANDS = {"small": 1, "medium": 100, "large": 300}


def with_peer_percentiles(
    scorecard: DataFrame,
    percentile_cols: Mapping[str, str] = ALL_PERCENTILES,
    *,
    peers: Sequence[str] = PEER_GROUP_KEYS,
    nulls: NullPolicy = "last",
) -> DataFrame:
    """Add the given percentile columns and `peer_group_size` to the scorecard.

    By default, hospitals with a null metric tie above all that report it. `nulls="exclude"` gives
    them a null percentile and ranks only the reporting hospitals.
    """
    ranked = scorecard
    for metric, output_col in percentile_cols.items():
        lookup = build_percentile_table(
            scorecard, peers, metric, descending=metric in LOWER_IS_BETTER, nulls=nulls
        )
        lookup = lookup.drop("n_ranked").withColumnsRenamed(
            {"percentile": output_col, "n_rows": "peer_group_size"}
        )
        ranked = left_join_null_safe(
            ranked.drop("peer_group_size"), lookup, [*peers, metric]
        )
    return ranked


def rating_benchmarks(scorecard: DataFrame) -> DataFrame:
    """Return each hospital's identifying columns, overall rating and peer percentile for that rating."""
    return with_peer_percentiles(scorecard.select(*HOSPITAL_COLUMNS), RATING_PERCENTILE)


def unpivot_benchmarks(benchmarks: DataFrame) -> DataFrame:
    """Unpivot the full benchmarks to one row per hospital and ranked metric."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias("value"),
            F.col(percentile_col).alias("peer_percentile"),
        )
        for metric, percentile_col in ALL_PERCENTILES.items()
    ]
    return benchmarks.select(
        "hospital_id", "state", F.inline(F.array(*metric_structs)), "peer_group_size"
    )


def compute_directional_percentiles(scorecard: DataFrame) -> DataFrame:
    """Compute a direction-adjusted percentile per hospital and metric among the `n_ranked` peers that report it."""
    metrics = unpivot_metrics(scorecard, ["hospital_id", *PEER_GROUP_KEYS]).withColumn(
        "merit", direction_adjusted_value()
    )
    ranked = with_percentile(
        metrics, [*PEER_GROUP_KEYS, "metric"], "merit", nulls="exclude"
    )
    return ranked.select(
        "hospital_id",
        *PEER_GROUP_KEYS,
        "metric",
        "value",
        F.col("percentile").alias("peer_percentile"),
        "n_ranked",
    )


def build_leaderboards(percentiles: DataFrame, size: int = 10) -> DataFrame:
    """Return the top and bottom hospitals per metric from `compute_directional_percentiles`, breaking ties by value."""
    eligible = percentiles.filter(
        F.col("value").isNotNull() & (F.col("n_ranked") >= MIN_PEERS)
    )
    candidates = eligible.withColumn("side", F.explode(F.lit(["top", "bottom"])))
    sign = F.when(F.col("side") == "top", -1).otherwise(1)
    order_by = [
        sign * F.col("peer_percentile"),
        sign * direction_adjusted_value(),
        "hospital_id",
    ]
    return top_per_group(candidates, ["metric", "side"], order_by, size).select(
        "metric",
        "side",
        "position",
        "hospital_id",
        *PEER_GROUP_KEYS,
        "value",
        "peer_percentile",
        "n_ranked",
    )


def compute_readmission_percentiles(scorecard: DataFrame) -> DataFrame:
    """Compute readmission percentiles from each peer group's rate histogram, skipping hospitals with no rate.

    Rates have four decimal places, so a histogram with one bin per value is bounded in size, mergeable
    across partitions like a sketch, and lossless: the estimate equals the exact percentile.
    """
    rates = scorecard.select(
        "hospital_id", *PEER_GROUP_KEYS, READMISSION_RATE.column
    ).dropna(subset=[READMISSION_RATE.column])
    ranked = with_percentile(
        rates, PEER_GROUP_KEYS, READMISSION_RATE.column, descending=True
    )
    return ranked.select(
        *rates.columns, "n_ranked", F.col("percentile").alias("approx_pctile")
    )


def compute_experience_quantiles(
    experience: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate national top-box p10, p50 and p90 per question, with relative rank error at most `1 / accuracy`."""
    aggregated = (
        experience.filter(F.col("top_box_percent").isNotNull())
        .groupBy("hcahps_measure_id")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("top_box_percent", [0.1, 0.5, 0.9], accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(["p10", "p50", "p90"])
    ]
    return aggregated.select("hcahps_measure_id", "n_values", *quantiles)


def with_size_band(
    hospitals: DataFrame, bed_reports: DataFrame, bands: Mapping[str, int] = SIZE_BANDS
) -> DataFrame:
    """Add `bed_count` and `bed_count_band` from each hospital's latest report with a positive bed count."""
    valid_reports = bed_reports.filter(F.col("bed_count") > 0).select(
        HOSPITAL_ID.value().alias("hospital_id"),
        "report_date",
        "report_id",
        "bed_count",
    )
    latest_reports = latest_per_key(
        valid_reports, ["hospital_id"], ["report_date", "report_id"]
    )
    bands_desc = sorted(bands, key=bands.get, reverse=True)
    band = F.coalesce(
        *[F.when(F.col("bed_count") >= bands[name], name) for name in bands_desc],
        F.lit("unknown"),
    )
    joined = hospitals.join(
        latest_reports.select("hospital_id", "bed_count"), "hospital_id", "left"
    )
    return joined.withColumn("bed_count_band", band)


def build_size_band_benchmarks(
    hospital_dim: DataFrame,
    bed_reports: DataFrame,
    bands: Mapping[str, int] = SIZE_BANDS,
) -> DataFrame:
    """Compute rating percentiles among peers in the same size band."""
    banded_hospitals = with_size_band(hospital_dim, bed_reports, bands)
    ratings = banded_hospitals.select(
        "hospital_id", *PEER_GROUP_KEYS, "bed_count", "bed_count_band", "overall_rating"
    )
    return with_peer_percentiles(
        ratings, RATING_PERCENTILE, peers=SIZE_BAND_PEER_GROUP_KEYS
    )


def compute_size_band_percentiles(banded_scorecard: DataFrame) -> DataFrame:
    """Rank each metric of a `with_size_band` scorecard among peers in the same band. Nulls tie above all values."""
    metrics = unpivot_metrics(
        banded_scorecard, ["hospital_id", *SIZE_BAND_PEER_GROUP_KEYS]
    )
    ranked = with_percentile(
        metrics.withColumn("merit", direction_adjusted_value()),
        [*SIZE_BAND_PEER_GROUP_KEYS, "metric"],
        "merit",
    )
    return ranked.select(
        *metrics.columns,
        F.col("percentile").alias("peer_percentile"),
        F.col("n_rows").alias("peer_group_size"),
    )
