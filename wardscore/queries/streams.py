"""Queries that run the streaming jobs against the input tables.

Each table is split into `waves` batches that arrive out of time order. The job restarts for every batch,
so it must recover from its checkpoint and persisted tables alone.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.feeds import CARE, DIRECTORY, READMISSIONS, Feed, FeedTables
from wardscore.jobs.curate import compact_incremental_table
from wardscore.plans import silver
from wardscore.queries.defaults import RUN, NUM_ARRIVAL_BATCHES
from wardscore.queries.views import Views
from wardscore.scratch import materialize
from wardscore.session import run_concurrently
from wardscore.sources import landing
from wardscore.sources.lakehouse import SCORECARD, Lakehouse
from wardscore.streaming import curate, ingest, validation
from wardscore.streaming.runner import read_raw_stream


def _split(df: DataFrame, by: list[str], waves: int) -> list[DataFrame]:
    """Split all rows into `waves` disjoint DataFrames by hashing the `by` columns."""
    bucket = F.pmod(F.xxhash64(*by), F.lit(waves))
    return [df.filter(bucket == index) for index in range(waves)]


def _simulate_arrivals(
    lake: Lakehouse, raw_tables: FeedTables, waves: int
) -> Iterator[FeedTables]:
    """Append the raw tables to inbox directories in batches, yielding a stream per feed after each batch."""
    inbox_dirs = {feed: lake.folder(f"inbox/{feed.name}") for feed in raw_tables}
    batches = {
        feed: _split(df, ["facility_id", "_source_file"], waves)
        for feed, df in raw_tables.items()
    }
    for index in range(waves):
        writes = [
            partial(batches[feed][index].write.parquet, inbox_dirs[feed], "append")
            for feed in raw_tables
        ]
        run_concurrently(lake.spark, writes)
        yield {
            feed: read_raw_stream(lake.spark, feed, inbox_dirs[feed])
            for feed in raw_tables
        }


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = CARE,
    waves: int = NUM_ARRIVAL_BATCHES,
) -> DataFrame:
    """Append a feed's CSV files to an empty raw table as they land, each exactly once across restarts.

    The final restart finds no new files and is a no-op.
    """
    lake = Lakehouse.scratch(spark)
    downloads_df = Views(spark, data_dir).downloads().filter(F.col("feed") == feed.name)
    landing_dir = lake.folder(f"landing/{feed.name}")

    def run_stream() -> None:
        ingest.start_ingestion_stream(
            lake, feed, downloads_df, landing_dir
        ).awaitTermination()

    for batch_df in _split(downloads_df, ["file_id"], waves):
        landing.land(batch_df, landing_dir)
        run_stream()
    run_stream()
    return lake.raw(feed).read()


def stream_silver_hospital(
    spark: SparkSession, data_dir: str, waves: int = NUM_ARRIVAL_BATCHES
) -> DataFrame:
    """Incrementally update the hospital dimension from the directory stream, and return the final table."""
    raw_tables = Views(spark, data_dir).raw_tables([DIRECTORY])
    lake = Lakehouse.scratch(spark)
    for streams in _simulate_arrivals(lake, raw_tables, waves):
        curate.start_curation_stream(
            lake, DIRECTORY, streams[DIRECTORY]
        ).awaitTermination()
    return compact_incremental_table(lake, DIRECTORY).filter(silver.has_state())


def stream_readmission_validation(
    spark: SparkSession, data_dir: str, waves: int = NUM_ARRIVAL_BATCHES
) -> DataFrame:
    """Route streaming readmission rows to an accepted or a quarantine table, and count the outcomes."""
    views = Views(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    raw_tables = views.raw_tables([READMISSIONS])
    hospitals_df = materialize(
        views.hospitals(needed=["state"]).select("hospital_id", "state"), "dimension"
    )
    for streams in _simulate_arrivals(lake, raw_tables, waves):
        validation.start_validation_stream(
            lake, streams[READMISSIONS], hospitals_df
        ).awaitTermination()
    return validation.count_outcomes(lake)


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, waves: int = NUM_ARRIVAL_BATCHES
) -> DataFrame:
    """Update daily load metrics from the four raw streams, and return the final metrics."""
    raw_tables = Views(spark, data_dir).raw_tables()
    lake = Lakehouse.scratch(spark)
    for streams in _simulate_arrivals(lake, raw_tables, waves):
        ingest.start_load_metrics_stream(lake, streams).awaitTermination()
    return ingest.load_metrics_table(lake).read()


def stream_gold_scorecard(
    spark: SparkSession, data_dir: str, waves: int = NUM_ARRIVAL_BATCHES
) -> DataFrame:
    """Update the curated tables and the scorecard from the four raw streams, and return the final scorecard."""
    raw_tables = Views(spark, data_dir).raw_tables()
    lake = Lakehouse.scratch(spark)
    for streams in _simulate_arrivals(lake, raw_tables, waves):
        curate.catch_up_scorecard(lake, streams, RUN.now)
    return lake.serving(SCORECARD).read().drop("_gold_ts")
