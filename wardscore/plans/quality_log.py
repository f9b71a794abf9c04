"""Monitoring over the data quality run log. Run IDs sort lexicographically in chronological order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.operators.checks import HARD, SOFT, is_failure
from wardscore.operators.history import with_next_match
from wardscore.plans.quality import CHECK_KEY

# Run IDs start with the run date, formatted as yyyyMMdd.
_DATE_PREFIX_LENGTH = 8


def get_latest_run(log_df: DataFrame) -> DataFrame:
    """Return all log rows for the run with the highest ID."""
    latest_df = log_df.filter(
        F.col("batch_id") == log_df.agg(F.max("batch_id")).scalar()
    )
    results = latest_df.select(
        "run_ts", "batch_id", *CHECK_KEY, "severity", "result", "rows_failed", "detail"
    )
    return results.orderBy(
        F.desc("severity"), "result", *CHECK_KEY, "run_ts", "rows_failed", "detail"
    )


def get_recent_results(log_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently logged check results."""
    output_columns = [*CHECK_KEY, "severity", "result", "rows_failed"]
    return (
        log_df.orderBy(F.desc("run_ts"), F.desc("batch_id"), *output_columns)
        .limit(limit)
        .select("batch_id", *output_columns)
    )


def evaluate_quality_gate(log_df: DataFrame) -> DataFrame:
    """Count check failures and warnings per run, and flag runs where a hard failure blocks publishing.

    Each check counts once per run, even if it was logged multiple times.
    """
    conditions = {
        "hard_failures": is_failure(HARD),
        "soft_failures": is_failure(SOFT),
        "warnings": F.col("result") == "warn",
    }
    checks = log_df.groupBy("batch_id", *CHECK_KEY).agg(
        F.max("run_ts").alias("run_ts"),
        *[F.bool_or(condition).alias(name) for name, condition in conditions.items()],
    )
    return checks.groupBy("batch_id").agg(
        F.count("*").alias("n_checks"),
        *[F.count_if(name).alias(name) for name in conditions],
        F.bool_or("hard_failures").alias("is_blocked"),
        F.max("run_ts").alias("last_run_ts"),
    )


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Find each streak of consecutive runs in which a check did not pass.

    Runs belong to the same streak exactly when they share the next passing run, so that is the grouping
    key. A failed primary key check is logged under a different name, which is normalized first.
    """
    check_name = F.regexp_replace("check_name", r"^pk_(?:not_null|unique)\(", "pk(")
    not_passed = F.col("result") != "pass"
    runs = (
        log_df.withColumn("check_name", check_name)
        .groupBy(*CHECK_KEY, "batch_id")
        .agg(
            F.bool_or(not_passed).alias("is_bad"),
            F.max(F.when(not_passed, F.col("rows_failed"))).alias("rows_failed"),
        )
    )
    run_date = F.col("batch_id").substr(1, _DATE_PREFIX_LENGTH)
    streaks = (
        with_next_match(
            runs,
            CHECK_KEY,
            "batch_id",
            ~F.col("is_bad"),
            run_date,
            "recovered_batch_id",
        )
        .filter("is_bad")
        .groupBy(*CHECK_KEY, "recovered_batch_id")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("n_runs"),
            F.max("rows_failed").alias("max_rows_failed"),
        )
    )
    return streaks.select(
        *CHECK_KEY,
        "first_batch_id",
        "last_batch_id",
        "n_runs",
        "max_rows_failed",
        "recovered_batch_id",
    )
