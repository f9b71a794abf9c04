"""Dashboard tiles and reports over the curated and serving tables. Sorted results break ties by key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.functions.numbers import rounded_mean, rounded_ratio
from wardscore.operators.latest import top_per_group
from wardscore.plans.benchmarks import MIN_PEERS, PEER_GROUP_KEYS
from wardscore.plans.scorecard import HEART_ATTACK, OVERALL_EXPERIENCE, READMISSION_RATE

# A scorecard older than this many calendar days is overdue.
MAX_SCORECARD_AGE_DAYS = 30

_DISPLAY_PERCENT_TYPE = "decimal(6,2)"
_LISTING_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "state",
    "hospital_type",
    "overall_rating",
)


def _mean_rating() -> Column:
    return rounded_mean(F.col("overall_rating"), 2).cast("double")


def _mean_readmission_pct() -> Column:
    return (
        rounded_mean(F.col(READMISSION_RATE.column) * 100, 2)
        .cast(_DISPLAY_PERCENT_TYPE)
        .alias("avg_readmission_pct")
    )


def _display_percentile() -> Column:
    return F.round("overall_rating_pctile", 1).alias("peer_pctile")


def hospitals_tracked(scorecard: DataFrame) -> DataFrame:
    """Count distinct hospitals, including unrated ones."""
    return scorecard.agg(F.count_distinct("hospital_id").alias("hospitals_tracked"))


def national_avg_rating(scorecard: DataFrame) -> DataFrame:
    """Return the national mean rating, rounded to two decimal places."""
    return scorecard.agg(_mean_rating().alias("avg_overall_rating"))


def state_summary(scorecard: DataFrame) -> DataFrame:
    """Return the count, mean rating and mean readmission percentage of each state's rated hospitals."""
    return (
        scorecard.filter(F.col("overall_rating").isNotNull())
        .groupBy("state")
        .agg(
            F.count("*").alias("n_hospitals"),
            _mean_rating().alias("avg_rating"),
            _mean_readmission_pct(),
        )
        .orderBy(F.desc("n_hospitals"), "state")
    )


def _top_n_by_percentile(
    benchmarks: DataFrame, sort_order: Column, limit: int
) -> DataFrame:
    eligible_df = benchmarks.dropna(subset="overall_rating_pctile").filter(
        F.col("peer_group_size") >= MIN_PEERS
    )
    return (
        eligible_df.orderBy(sort_order, "hospital_id")
        .limit(limit)
        .select(*_LISTING_COLUMNS, _display_percentile(), "peer_group_size")
    )


def top_hospitals(benchmarks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hospitals with the highest rating percentiles, excluding peer groups smaller than `MIN_PEERS`."""
    return _top_n_by_percentile(benchmarks, F.desc("overall_rating_pctile"), limit)


def bottom_hospitals(benchmarks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hospitals with the lowest rating percentiles, excluding peer groups smaller than `MIN_PEERS`."""
    return _top_n_by_percentile(benchmarks, F.asc("overall_rating_pctile"), limit)


def percentile_histogram(benchmarks: DataFrame, width: int = 5) -> DataFrame:
    """Count hospitals per rating percentile bin, ignoring nulls. Each bin is labelled with its lower bound."""
    bin_start = F.floor(F.col("overall_rating_pctile") / width) * width
    ranked_df = benchmarks.dropna(subset="overall_rating_pctile")
    return (
        ranked_df.groupBy(bin_start.alias("pctile_band"))
        .agg(F.count("*").alias("n_hospitals"))
        .orderBy("pctile_band")
    )


def readmission_by_type(scorecard: DataFrame) -> DataFrame:
    """Return the mean readmission percentage per hospital type, highest first."""
    return (
        scorecard.filter(F.col(READMISSION_RATE.column).isNotNull())
        .groupBy("hospital_type")
        .agg(_mean_readmission_pct(), F.count("*").alias("n"))
        .orderBy(F.desc("avg_readmission_pct"), "hospital_type")
    )


def readmission_by_ownership(scorecard: DataFrame) -> DataFrame:
    """Return the mean readmission percentage per `hospital_ownership` and its difference from the national mean."""
    rate = F.col(READMISSION_RATE.column)
    ownership_stats = (
        scorecard.filter(rate.isNotNull())
        .groupBy("hospital_ownership")
        .agg(
            F.count("*").alias("n"), _mean_readmission_pct(), F.sum(rate).alias("total")
        )
    )
    # The unpartitioned window only processes one row per ownership type. Both means use a common
    # denominator so that only their difference is rounded.
    n, total = F.col("n"), F.col("total")
    national_n, national_total = (
        F.sum(column).over(Window.partitionBy()) for column in (n, total)
    )
    gap = rounded_ratio(
        (total * national_n - national_total * n) * 100,
        n.cast("decimal(18,0)") * national_n,
        2,
    )
    return ownership_stats.withColumn(
        "gap_to_national_pct", gap.cast(_DISPLAY_PERCENT_TYPE)
    ).drop("total")


def hospital_lookup(benchmarks: DataFrame, state: str) -> DataFrame:
    """List a state's hospitals, highest rated first. `benchmarks` has every scorecard column, so no join is needed."""
    return (
        benchmarks.filter(F.col("state") == state)
        .select(
            *_LISTING_COLUMNS,
            (F.col(READMISSION_RATE.column) * 100)
            .cast(_DISPLAY_PERCENT_TYPE)
            .alias("readmission_pct"),
            F.col(OVERALL_EXPERIENCE.column).alias("patient_exp_topbox_pct"),
            _display_percentile(),
        )
        .orderBy(F.desc_nulls_last("overall_rating"), "hospital_id")
    )


def scorecard_freshness(scorecard: DataFrame, now: datetime) -> DataFrame:
    """Return the number of calendar days since the scorecard was built and whether a rebuild is overdue."""
    age_days = F.datediff(F.lit(now.date()), F.max("_gold_ts").cast("date"))
    return scorecard.agg(
        age_days.alias("days_since_last_gold_build"),
        (age_days > MAX_SCORECARD_AGE_DAYS).alias("is_overdue"),
    )


def largest_states(scorecard: DataFrame, limit: int = 15) -> DataFrame:
    """Return the states with the most hospitals, including unrated ones, and their unrounded mean rating."""
    states = scorecard.groupBy("state").agg(
        F.count("*").alias("n_hospitals"), F.avg("overall_rating").alias("avg_rating")
    )
    return states.orderBy(F.desc("n_hospitals"), "state").limit(limit)


def largest_peer_groups(benchmarks: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest peer groups with their mean rating percentile, including unrated hospitals."""
    n_other_peers = F.greatest(F.col("peer_group_size") - 1, F.lit(1))
    # Convert percentiles back to integer ranks so the sum is exact regardless of summation order.
    rank = F.round(F.col("overall_rating_pctile") * n_other_peers / 100).cast(
        "decimal(18,0)"
    )
    mean_percentile = rounded_ratio(
        F.sum(rank) * 100, F.sum(n_other_peers.cast("decimal(18,0)")), 1
    )
    peer_groups = benchmarks.groupBy(*PEER_GROUP_KEYS).agg(
        mean_percentile.cast("double").alias("avg_pctile"),
        F.max("peer_group_size").cast("double").alias("peer_size"),
    )
    return peer_groups.orderBy(
        F.desc("peer_size"), *map(F.asc_nulls_last, PEER_GROUP_KEYS)
    ).limit(limit)


def best_heart_attack_outcomes(scorecard: DataFrame, limit: int = 10) -> DataFrame:
    """Return each state's hospitals with the lowest excess readmission ratio after a heart attack."""
    candidates = scorecard.filter(F.col(HEART_ATTACK.column) > 0)
    counts = candidates.groupBy("state").agg(F.count("*").alias("n_candidates"))
    top_df = top_per_group(
        candidates, ["state"], [HEART_ATTACK.column, "hospital_id"], limit
    )
    return top_df.join(counts, "state").select(
        "state",
        "position",
        "hospital_id",
        "hospital_name",
        HEART_ATTACK.column,
        "overall_rating",
        "n_candidates",
    )


def dimension_coverage(dimension: DataFrame) -> DataFrame:
    """Count the dimension's rows, distinct hospitals and states. The row and hospital counts must be equal."""
    return dimension.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("hospital_id").alias("unique_hospitals"),
        F.count_distinct("state").alias("n_states"),
    )


def top_rated_in_state(dimension: DataFrame, state: str, limit: int = 20) -> DataFrame:
    """Return a state's highest-rated hospitals, with unrated ones last."""
    state_hospitals = dimension.filter(F.col("state") == state).select(
        "hospital_id",
        "hospital_name",
        "state",
        "city",
        "hospital_type",
        "is_overall_rating_suppressed",
        "overall_rating",
    )
    return state_hospitals.orderBy(
        F.desc_nulls_last("overall_rating"), "hospital_id"
    ).limit(limit)
