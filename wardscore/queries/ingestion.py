"""Queries that read and ingest CSV deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscore.feeds import DIRECTORY, FEEDS, READMISSIONS, Feed, source_columns
from wardscore.jobs.ingest import copy_history, ingest, replay
from wardscore.operators.frames import collect_bounded
from wardscore.plans import deliveries, raw_audits
from wardscore.scratch import materialize, scratch_folder
from wardscore.sources import landing
from wardscore.sources.inputs import Inputs
from wardscore.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str, feed: Feed = DIRECTORY) -> DataFrame:
    """Land a feed's downloads as CSV files, and read every record back as strings with its source file."""
    downloads_df = (
        Inputs(spark, data_dir).downloads().filter(F.col("feed") == feed.name)
    )
    landing_dir = scratch_folder(spark, "landing")
    landing.land(downloads_df, landing_dir)
    return deliveries.raw_rows(
        landing.read_landed_downloads(downloads_df, landing_dir), feed.raw_columns
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every download, and count the values that would lose leading zeros."""
    return deliveries.inferred_types(Inputs(spark, data_dir).downloads())


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize CSV headers to column names, and report schema drift against the raw tables.

    Logs a warning when multiple headers in a file normalize to the same name.
    """
    inputs = Inputs(spark, data_dir)
    downloads_df = inputs.downloads()
    for collision in collect_bounded(
        deliveries.header_clashes(downloads_df), "clashing headers"
    ):
        logger.warning(
            "%s, batch %s: several headers become %r in %d files", *collision
        )
    columns_by_feed = {
        feed.name: source_columns(inputs.raw_as_stored(feed).schema) for feed in FEEDS
    }
    return deliveries.schema_drift(downloads_df, columns_by_feed)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery once into copies of the raw tables, and report its status with batch and table row counts."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    downloads_df = inputs.downloads()
    copy_history(lake, inputs)
    outcomes_df = ingest(lake, downloads_df).drop("error")
    batch_counts_df = raw_audits.count_rows_per_batch(lake.raw_tables()).toDF(
        "feed", "batch_id", "batch_rows"
    )
    joined_df = outcomes_df.join(batch_counts_df, ["feed", "batch_id"], "full").fillna(
        {"batch_rows": 0}
    )
    table_rows = F.sum("batch_rows").over(Window.partitionBy("feed"))
    return joined_df.withColumn("table_rows", table_rows).filter(
        F.col("status").isNotNull()
    )


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery once, then count the missing and extra rows in the raw tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    downloads_df = inputs.downloads()
    copy_history(lake, inputs)
    outcomes_df = ingest(lake, downloads_df)
    return deliveries.verification(downloads_df, lake.raw_tables(), outcomes_df)


def batch_replay(
    spark: SparkSession, data_dir: str, feed: Feed = READMISSIONS
) -> DataFrame:
    """Overwrite redelivered batches in a copy of a raw table, and report each batch's row count before and after."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    downloads_df = inputs.downloads()
    copy_history(lake, inputs, [feed])
    before_df = materialize(
        lake.raw(feed)
        .read()
        .groupBy("_batch_id")
        .agg(F.count("*").alias("rows_before")),
        "batches",
    )
    is_replayed = F.col("_batch_id").isin(replay(lake, feed, downloads_df))
    after_df = (
        lake.raw(feed)
        .read()
        .groupBy("_batch_id")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("_source_file").alias("n_source_files"),
            F.max("_ingest_ts").alias("latest_ts"),
        )
    )
    batches_df = before_df.select(
        "_batch_id", is_replayed.alias("replayed"), "rows_before"
    )
    return batches_df.join(after_df, "_batch_id", "left").fillna(0)
