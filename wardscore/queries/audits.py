"""Audit queries for raw loads, curation results and the lineage of published values."""

from pyspark.sql import DataFrame, SparkSession

from wardscore.feeds import CARE, EXPERIENCE, FEEDS, MEASURE_FEEDS
from wardscore.plans import curated_audits, raw_audits, reports, silver
from wardscore.queries.views import Views


def bronze_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per feed and batch."""
    return raw_audits.count_rows_per_batch(Views(spark, data_dir).raw_tables())


def bronze_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, batch count and latest load time of each raw table."""
    return raw_audits.summarize_loads(Views(spark, data_dir).raw_tables())


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw batch as a numbered table version, with its timestamps, file count and row count."""
    return raw_audits.build_write_history(Views(spark, data_dir).raw_tables())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column stored in the raw tables: missing values, suppression markers and maximum length."""
    views = Views(spark, data_dir)
    return raw_audits.profile_columns(
        {feed: views.raw_as_stored(feed) for feed in FEEDS}
    )


def approx_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct facility counts, per raw batch and cumulative."""
    return raw_audits.estimate_facility_coverage(Views(spark, data_dir).raw_tables())


def normalize_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw facility ID variant to its normalized form, with the lossy numeric cast for comparison."""
    return raw_audits.audit_facility_ids(Views(spark, data_dir).raw_tables())


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw measure names to the controlled vocabulary and report unmapped names."""
    views = Views(spark, data_dir)
    return raw_audits.compute_vocabulary_coverage(
        views.raw_tables(MEASURE_FEEDS), views.vocabulary()
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that fail type conversion, excluding suppression markers."""
    return raw_audits.find_unparsed_values(Views(spark, data_dir).raw_tables())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate patient-experience keys within a batch, distinguishing exact duplicates from conflicts."""
    return raw_audits.find_batch_duplicates(
        EXPERIENCE, Views(spark, data_dir).raw(EXPERIENCE)
    )


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct hospitals and states in the hospital dimension."""
    return reports.dimension_coverage(
        Views(spark, data_dir).hospitals(needed=["state"])
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows rejected during curation, with the rejection reason and the record as JSON."""
    raw_tables = Views(spark, data_dir).raw_tables()
    return raw_audits.map_raw_tables(
        raw_tables,
        lambda feed, df: silver.get_rejected_rows(
            silver.deduplicate_and_validate(feed, df)
        ),
    )


def measure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each curated measure with its standard name and the number of reporting hospitals."""
    views = Views(spark, data_dir)
    curated_tables = {
        feed: views.measures(feed, needed=[feed.measure_name]) for feed in MEASURE_FEEDS
    }
    return curated_audits.build_measure_catalog(curated_tables, views.vocabulary())


def care_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each care measure's scores into numeric, suppressed, missing and text values."""
    return curated_audits.profile_care_scores(
        Views(spark, data_dir).measures(CARE, needed=["score"])
    )


def orphan_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facilities that report measures but are missing from the hospital dimension, with the reason."""
    return curated_audits.find_orphan_facilities(Views(spark, data_dir).raw_tables())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's raw row count with its curated, superseded and rejected row counts."""
    return curated_audits.reconcile_row_counts(Views(spark, data_dir).raw_tables())


def scorecard_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each scorecard value back to its source batches and files."""
    return curated_audits.build_scorecard_lineage(Views(spark, data_dir).raw_tables())
