"""Data quality checks for the curated tables, and the rows that fail them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import (
    CARE,
    DIRECTORY,
    EXPERIENCE,
    FEEDS,
    READMISSIONS,
    Feed,
    FeedTables,
)
from wardscore.operators.checks import (
    Check,
    ForeignKey,
    Freshness,
    InRange,
    NullRate,
    offending_rows,
    run_checks,
)
from wardscore.operators.frames import conform_to_schema, union_with_label
from wardscore.operators.latest import top_per_group

CHECK_KEY = ("table_name", "check_name")

# Agreed data quality thresholds.
MAX_AGE_DAYS = 180
MAX_READMISSION_NULL_RATE = 0.15
VALUE_CHECKS = {
    DIRECTORY: (
        NullRate("state", 0.0),
        NullRate("hospital_name", 0.01),
        NullRate("overall_rating", 0.25),
        InRange("overall_rating", 1, 5),
    ),
    READMISSIONS: (NullRate("predicted_readmission_rate", MAX_READMISSION_NULL_RATE),),
    EXPERIENCE: (
        InRange("top_box_percent", 0, 100),
        InRange("bottom_box_percent", 0, 100),
    ),
    CARE: (),
}

# Curated columns referenced by at least one value check.
CHECKED_COLUMNS = frozenset(
    check.column for checks in VALUE_CHECKS.values() for check in checks
)

_FAILED_ROW_TYPES = {
    "check_name": "string",
    "hospital_id": "string",
    "measure_id": "string",
    "start_date": "date",
    "_batch_id": "string",
    "failing_column": "string",
    "failing_value": "string",
}


def build_check_suite(feed: Feed, dimension: DataFrame, now: datetime) -> list[Check]:
    """Build a table's value, freshness and (for measures) foreign key checks. The primary key is checked separately."""
    checks = [*VALUE_CHECKS[feed], Freshness("_ingest_ts", MAX_AGE_DAYS, now)]
    if feed is not DIRECTORY:
        checks.append(ForeignKey("hospital_id", dimension, "hospital_id"))
    return checks


def check_results(
    curated: FeedTables, now: datetime, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one result row per check on the given feeds' curated tables. A failure never stops the other checks."""
    results = {
        feed.curated_table: run_checks(
            curated[feed],
            build_check_suite(feed, curated[DIRECTORY], now),
            primary_key=feed.keys,
        )
        for feed in feeds
    }
    return union_with_label(results, "table_name")


def get_failed_rows(
    curated: FeedTables, now: datetime, results: DataFrame | None = None
) -> DataFrame:
    """Return the key, batch and value of each curated row that violates a failed check, once per check.

    Pass stored `check_results` for these tables as `results` to avoid rerunning the checks. They are collected eagerly.
    """
    failed_checks = (
        None
        if results is None
        else results.filter(F.col("result") == "fail").select(*CHECK_KEY).collect()
    )

    def get_feed_failures(feed: Feed) -> DataFrame:
        check_names = (
            None
            if failed_checks is None
            else [
                check for table, check in failed_checks if table == feed.curated_table
            ]
        )
        failed_df = offending_rows(
            curated[feed], build_check_suite(feed, curated[DIRECTORY], now), check_names
        )
        if feed.measure_id:
            failed_df = failed_df.withColumnRenamed(feed.measure_id, "measure_id")
        return conform_to_schema(failed_df, _FAILED_ROW_TYPES)

    return union_with_label(
        {feed.curated_table: get_feed_failures(feed) for feed in curated}, "table_name"
    )


def with_failure_samples(
    results: DataFrame, failures: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Add the number of failing hospitals from `get_failed_rows`, and the first few IDs, to each check result."""
    hospitals = failures.select(*CHECK_KEY, "hospital_id").distinct()
    counts = hospitals.groupBy(*CHECK_KEY).agg(F.count("*").alias("n_hospitals"))
    samples = (
        top_per_group(hospitals, CHECK_KEY, ["hospital_id"], sample_size)
        .groupBy(*CHECK_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_list("hospital_id")), ",").alias(
                "sample_failures"
            )
        )
    )
    return results.join(
        counts.join(samples, list(CHECK_KEY)), list(CHECK_KEY), "left"
    ).fillna({"n_hospitals": 0})
