"""Queries for the ten dashboard tiles, and the job that refreshes them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.feeds import DIRECTORY
from wardscore.jobs.publish import publish_ranked, refresh_dashboard
from wardscore.jobs.run import Run
from wardscore.plans import benchmarks, quality_log, reports, scorecard
from wardscore.plans.scorecard import OVERALL_EXPERIENCE, READMISSION_RATE
from wardscore.queries.defaults import RUN, STATE
from wardscore.queries.views import Views
from wardscore.sources.lakehouse import Lakehouse


def _last_directory_load(views: Views) -> Column:
    return views.raw(DIRECTORY).agg(F.max("_ingest_ts")).scalar()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, state: str = STATE, run: Run = RUN
) -> DataFrame:
    """Publish the serving tables as of the latest load, write all ten tiles from them and return the row counts."""
    views = Views(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    check_log_df = views.check_log()
    publish_ranked(lake, views.scorecard(built_at=_last_directory_load(views)))
    return refresh_dashboard(lake, check_log_df, state, run.now)


def hospitals_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hospitals on the scorecard."""
    return reports.hospitals_tracked(Views(spark, data_dir).hospitals(needed=()))


def national_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean overall rating of all rated hospitals."""
    return reports.national_avg_rating(Views(spark, data_dir).hospitals())


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean rating and mean readmission percentage of rated hospitals per state."""
    return reports.state_summary(Views(spark, data_dir).scorecard([READMISSION_RATE]))


def top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten hospitals by rating percentile in peer groups of ten or more. Includes unrated hospitals."""
    return reports.top_hospitals(Views(spark, data_dir).rating_benchmarks())


def bottom_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bottom ten hospitals by rating percentile in peer groups of ten or more."""
    return reports.bottom_hospitals(Views(spark, data_dir).rating_benchmarks())


def percentile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hospitals in each five-point rating percentile bucket."""
    return reports.percentile_histogram(Views(spark, data_dir).rating_benchmarks())


def readmission_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hospital-wide readmission percentage per hospital type."""
    return reports.readmission_by_type(
        Views(spark, data_dir).scorecard([READMISSION_RATE])
    )


def hospital_lookup(
    spark: SparkSession, data_dir: str, state: str = STATE
) -> DataFrame:
    """List one state's hospitals with rating, readmissions, patient experience and peer percentile."""
    measures = [READMISSION_RATE, OVERALL_EXPERIENCE]
    raw_tables = Views(spark, data_dir).raw_tables(
        [DIRECTORY, *scorecard.get_source_feeds(measures)]
    )
    scorecard_df = scorecard.build_for_state(raw_tables, F.lit(None), state, measures)
    return reports.hospital_lookup(
        benchmarks.with_peer_percentiles(scorecard_df, benchmarks.RATING_PERCENTILE),
        state,
    )


def latest_dq_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all check results of the most recent logged run."""
    return quality_log.get_latest_run(Views(spark, data_dir).check_log())


def gold_freshness(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Return the age in calendar days of a scorecard built at the latest load, and whether it is stale."""
    views = Views(spark, data_dir)
    scorecard_df = views.hospitals(needed=()).withColumn(
        "_gold_ts", _last_directory_load(views)
    )
    return reports.scorecard_freshness(scorecard_df, run.now)
