"""Physical layout queries: clustering, compaction and file statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.feeds import EXPERIENCE
from wardscore.functions.times import timestamp_literal
from wardscore.jobs import maintain
from wardscore.jobs.run import Run
from wardscore.operators.layout import separated_by
from wardscore.plans import benchmarks, scorecard
from wardscore.queries.defaults import RUN
from wardscore.queries.views import Views
from wardscore.scratch import staged
from wardscore.session import unsorted_writes
from wardscore.sources.lakehouse import SCORECARD, SERVING_SORT_COLUMNS, Lakehouse


def layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw patient experience partitioned by load date, and report row, file and byte counts per partition."""
    raw_df = Views(spark, data_dir).raw(EXPERIENCE)
    table = Lakehouse.scratch(spark).table(
        f"bronze/{EXPERIENCE.raw_table}", "_batch_date"
    )
    with unsorted_writes(spark):
        table.overwrite(
            raw_df.withColumn("_batch_date", F.col("_ingest_ts").cast("date"))
        )
    partitioned_df = table.read()
    batch_counts_df = partitioned_df.groupBy("_batch_date").agg(
        F.count_distinct("_batch_id").alias("n_batches")
    )
    profile_df = maintain.layout_profile(partitioned_df, ["_batch_date"]).join(
        batch_counts_df, "_batch_date"
    )
    return profile_df.select(
        "_batch_date", "n_rows", "n_batches", "n_files", "n_bytes", "largest_file_bytes"
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write patient experience clustered by state and hospital, and report how many files each state spans."""
    table = Lakehouse.scratch(spark).curated(EXPERIENCE)
    with staged(Views(spark, data_dir).measures_with_state(EXPERIENCE)) as staged_df:
        table.overwrite(staged_df.withColumn("_silver_ts", timestamp_literal(RUN.now)))
    row_counts_df = (
        table.read().groupBy("state", "hospital_id", "_metadata.file_name").count()
    )
    return row_counts_df.groupBy("state").agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("hospital_id").alias("n_hospitals"),
        F.min("hospital_id").alias("min_hospital_id"),
        F.max("hospital_id").alias("max_hospital_id"),
        F.count_distinct("file_name").alias("n_files"),
    )


def compact_zorder(spark: SparkSession, data_dir: str, run: Run = RUN) -> DataFrame:
    """Write the scorecard as one file per state and batch, then compact it, Z-ordered by year and hospital."""
    scorecard_df = scorecard.build_base(
        Views(spark, data_dir).hospitals(), timestamp_literal(run.now)
    )
    split_by_batch = partial(separated_by, column="_source_batch_id")
    table = Lakehouse.scratch(spark).table(f"gold/{SCORECARD}", "state", split_by_batch)
    with staged(scorecard_df) as staged_df:
        table.overwrite(staged_df)
    maintain.compact(table, SERVING_SORT_COLUMNS, z_order=True, everything=True)
    return table.read().select(
        *benchmarks.HOSPITAL_COLUMNS, "_gold_ts", "_source_batch_id"
    )
