"""Build, merge and history queries for the curated tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.feeds import (
    CARE,
    DIRECTORY,
    EXPERIENCE,
    FEEDS,
    MEASURE_FEEDS,
    READMISSIONS,
    Feed,
)
from wardscore.jobs.curate import (
    curate,
    curate_all,
    compact_incremental_table,
    merge_batches_in_order,
    merge_new_rows,
)
from wardscore.jobs.maintain import compact_curated
from wardscore.jobs.run import Run
from wardscore.jobs.upsert import upsert
from wardscore.operators.frames import union_with_label
from wardscore.operators.layout import clustered
from wardscore.operators.merge import with_merge_action
from wardscore.plans import silver, trends
from wardscore.queries.defaults import CUTOFFS, AS_OF_TIMESTAMP, RUN, YEAR_END
from wardscore.queries.views import Views
from wardscore.scratch import materialize_all
from wardscore.sources.lakehouse import Lakehouse


def _build_curated_table(
    spark: SparkSession, data_dir: str, feed: Feed, run: Run
) -> DataFrame:
    views = Views(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    hospitals_df = None if feed is DIRECTORY else views.hospitals(needed=["state"])
    curate(lake, feed, views.raw(feed), run.now, hospitals_df)
    return lake.curated(feed).read()


def _build_raw_snapshots(
    raw_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Return a snapshot of the raw table at each cutoff, followed by the current table."""
    return [
        *(silver.filter_loaded_before(raw_df, cutoff) for cutoff in cutoffs),
        raw_df,
    ]


def silver_hospital(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Write the hospital dimension: the latest typed directory record for each facility that has a state."""
    return _build_curated_table(spark, data_dir, DIRECTORY, run)


def silver_readmission_measure(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Write the latest typed readmission record per hospital, measure and period, with the hospital's state."""
    return _build_curated_table(spark, data_dir, READMISSIONS, run)


def silver_patient_experience(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Write the latest typed patient-experience record per hospital and question, with the hospital's state."""
    return _build_curated_table(spark, data_dir, EXPERIENCE, run)


def silver_care_measure(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Write the latest care record per hospital and measure. Scores mix numbers and text, so they remain strings."""
    return _build_curated_table(spark, data_dir, CARE, run)


def silver_named_measures(
    spark: SparkSession, data_dir: str, run: Run = RUN
) -> DataFrame:
    """Write the three measure tables with standard measure names, and return their keys and names."""
    views = Views(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    curate_all(lake, views.raw_tables(), run.now, views.vocabulary())
    measure_tables = {
        feed.curated_table: df.withColumnsRenamed(
            {feed.measure_id: "measure_id", feed.measure_name: "measure_name"}
        )
        for feed, df in lake.curated_tables(MEASURE_FEEDS).items()
    }
    name_columns = ("measure_name", "standard_name", "is_mapped")
    return union_with_label(measure_tables, "table_name").select(
        "table_name", *READMISSIONS.keys, "state", *name_columns, "_batch_id"
    )


def silver_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_END, run: Run = RUN
) -> DataFrame:
    """Create the curated tables from rows loaded before `cutoff`, merge in a full refresh and compact them.

    Returns merge metrics for each table.
    """
    raw_tables = Views(spark, data_dir).raw_tables()
    lake = Lakehouse.scratch(spark)
    initial_counts = curate_all(
        lake,
        {
            feed: silver.filter_loaded_before(df, cutoff)
            for feed, df in raw_tables.items()
        },
        run.now,
    )
    merged_counts = curate_all(lake, raw_tables, run.now)
    compact_curated(lake)

    def compute_merge_metrics(feed: Feed) -> DataFrame:
        rows_after = F.count("*")
        rows_inserted = rows_after - initial_counts[feed]
        return (
            lake.curated(feed)
            .read()
            .agg(
                F.lit(initial_counts[feed]).cast("long").alias("rows_before"),
                rows_inserted.alias("inserted"),
                (merged_counts[feed] - rows_inserted).alias("updated"),
                (rows_after - merged_counts[feed]).alias("kept"),
                rows_after.alias("rows_after"),
                F.count_if(F.col("state").isNull()).alias("rows_without_state"),
            )
        )

    return union_with_label(
        {feed.curated_table: compute_merge_metrics(feed) for feed in FEEDS},
        "table_name",
    )


def readmission_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_END
) -> DataFrame:
    """Upsert readmissions loaded since `cutoff` into a table of earlier loads, and label each row's merge action."""
    raw_df = Views(spark, data_dir).raw(READMISSIONS)
    keys = READMISSIONS.keys
    table = Lakehouse.scratch(spark).table(
        "silver/readmissions", arrange=partial(clustered, columns=keys)
    )
    loads = {
        "target": silver.filter_loaded_before(raw_df, cutoff),
        "source": silver.filter_loaded_since(raw_df, cutoff),
    }
    latest_records = {
        side: silver.get_latest_records(READMISSIONS, df) for side, df in loads.items()
    }
    target_df, source_df = materialize_all(latest_records, "winners").values()
    table.overwrite(target_df)
    upsert(table, source_df, keys)
    return with_merge_action(table.read(), target_df, source_df, keys)


def merge_with_watermark(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Incrementally merge new patient-experience rows, with one run per cutoff and a final run for the rest."""
    raw_df = Views(spark, data_dir).raw(EXPERIENCE)
    lake = Lakehouse.scratch(spark)
    for run_number, snapshot_df in enumerate(_build_raw_snapshots(raw_df, cutoffs), 1):
        merge_new_rows(lake, EXPERIENCE, snapshot_df, run_number)
    return compact_incremental_table(lake, EXPERIENCE)


def merge_history(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Merge directory batches into the hospital dimension in order, and report inserts and changes per batch."""
    return merge_batches_in_order(
        Lakehouse.scratch(spark), Views(spark, data_dir).raw(DIRECTORY), run.now
    )


def silver_versions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = CUTOFFS,
    run: Run = RUN,
) -> DataFrame:
    """Refresh the hospital dimension at each cutoff and then with all data, logging statistics for each version."""
    raw_df = Views(spark, data_dir).raw(DIRECTORY)
    lake = Lakehouse.scratch(spark)
    table = lake.curated(DIRECTORY)
    audit_log = lake.table("audit/dimension_refreshes")
    for version, snapshot_df in enumerate(_build_raw_snapshots(raw_df, cutoffs)):
        curate(lake, DIRECTORY, snapshot_df, run.now)
        stats_df = table.read().agg(
            F.lit(version).cast("long").alias("version"),
            F.lit("merge" if version else "create").alias("operation"),
            F.count("*").alias("n_hospitals"),
            F.count("overall_rating").alias("n_rated"),
            F.max("_ingest_ts").alias("newest_ts"),
        )
        audit_log.append(stats_df)
    return audit_log.read()


def as_of_snapshot(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of the hospital dimension as of `moment`."""
    return trends.hospitals_as_of(Views(spark, data_dir).raw(DIRECTORY), moment)


def snapshot_diff(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIMESTAMP
) -> DataFrame:
    """List the hospitals added, removed or changed since `moment`."""
    raw_df = Views(spark, data_dir).raw(DIRECTORY)
    return trends.hospital_changes(
        trends.hospitals_as_of(raw_df, moment), silver.hospitals(raw_df)
    )


def hospital_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each hospital's name, state, type, ownership and rating."""
    return trends.hospital_history(Views(spark, data_dir).raw(DIRECTORY))


def readmission_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readmission rates that the publisher later revised for the same period."""
    return trends.readmission_revisions(Views(spark, data_dir).raw(READMISSIONS))
