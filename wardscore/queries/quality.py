"""Data quality checks on the raw and curated tables, and monitoring of past runs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardscore.feeds import DIRECTORY, MEASURE_FEEDS, READMISSIONS, FeedTables
from wardscore.jobs.run import Run
from wardscore.jobs.validate import (
    blocking_checks,
    check_and_log,
    enforce_gate,
    save_failed_rows,
)
from wardscore.plans import curated_audits, quality, quality_log, raw_audits, silver
from wardscore.queries.defaults import RUN
from wardscore.queries.views import Views
from wardscore.scratch import materialize, materialize_all
from wardscore.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)


def _load_tables_for_checks(spark: SparkSession, data_dir: str) -> FeedTables:
    return silver.build_curated_tables(
        Views(spark, data_dir).raw_tables(), needed=quality.CHECKED_COLUMNS
    )


def dq_suite(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Run the six checks on the hospital dimension and log the results, then raise if a HARD check failed."""
    hospitals_df = Views(spark, data_dir).hospitals()
    results_df = check_and_log(
        Lakehouse.scratch(spark), {DIRECTORY: hospitals_df}, [DIRECTORY], run
    )
    enforce_gate(results_df)
    return results_df


def dq_measure_suites(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Run and log the twelve checks on the measure tables, warning about failures that would block publishing."""
    results_df = check_and_log(
        Lakehouse.scratch(spark),
        _load_tables_for_checks(spark, data_dir),
        MEASURE_FEEDS,
        run,
    )
    for check in blocking_checks(results_df):
        logger.warning("run %s: %s failed and blocks publishing", run.id, check)
    return results_df


def dq_failed_rows(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Write the curated rows that violate each failed check, with the offending column and value."""
    curated_tables = materialize_all(
        _load_tables_for_checks(spark, data_dir), "checked"
    )
    return save_failed_rows(Lakehouse.scratch(spark), curated_tables, run)


def dq_failure_samples(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Summarize all eighteen checks, with sample hospitals for each failed check."""
    curated_tables = materialize_all(
        _load_tables_for_checks(spark, data_dir), "checked"
    )
    results_df = materialize(
        quality.check_results(curated_tables, run.now).drop("detail"), "results"
    )
    return quality.with_failure_samples(
        results_df,
        save_failed_rows(Lakehouse.scratch(spark), curated_tables, run, results_df),
    )


def dq_stale_hospitals(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """List the hospitals whose latest record in a curated table is more than 180 days old."""
    return curated_audits.find_stale_hospitals(
        silver.build_curated_tables(Views(spark, data_dir).raw_tables(), needed=()),
        run.now,
    )


def dq_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw batch for missing and duplicate primary keys."""
    return raw_audits.check_primary_keys(Views(spark, data_dir).raw_tables())


def dq_null_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fraction of null readmission rates per batch and measure, and count suppressed values."""
    return raw_audits.check_null_rate_by_batch(Views(spark, data_dir).raw(READMISSIONS))


def dq_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn about raw batches whose row count differs from the previous batch by more than 10%."""
    return raw_audits.check_batch_volumes(Views(spark, data_dir).raw_tables())


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether HARD failures blocked publishing for each logged run."""
    return quality_log.evaluate_quality_gate(Views(spark, data_dir).check_log())


def dq_failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive logged runs in which a check failed or warned."""
    return quality_log.find_failure_streaks(Views(spark, data_dir).check_log())


def dq_recent_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 most recently logged check results."""
    return quality_log.get_recent_results(Views(spark, data_dir).check_log())
