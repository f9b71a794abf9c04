"""Ingest CSV files as they land and track load metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardscore.feeds import Feed, FeedTables
from wardscore.jobs.ingest import create_raw_tables
from wardscore.plans import deliveries, raw_audits
from wardscore.session import session_setting
from wardscore.sources import landing
from wardscore.sources.lakehouse import Lakehouse
from wardscore.sources.table import Table
from wardscore.streaming.runner import append_once, start

# The aggregation state is only one row per table and day, regardless of data volume.
METRIC_STATE_PARTITIONS = 4


def start_ingestion_stream(
    lake: Lakehouse,
    feed: Feed,
    downloads_df: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each download to the feed's raw table exactly once, as it lands in `folder`."""
    create_raw_tables(lake, [feed])
    stream_name = f"load_{feed.name}"

    def ingest_batch(lines_df: DataFrame, batch_no: int) -> None:
        raw_df = deliveries.raw_rows(
            landing.get_micro_batch_downloads(downloads_df, lines_df), feed.raw_columns
        )
        append_once(lake.raw(feed), raw_df, stream_name, batch_no)

    return start(
        lake,
        stream_name,
        landing.stream_landed_files(lake.spark, folder),
        ingest_batch,
        interval,
    )


def load_metrics_table(lake: Lakehouse) -> Table:
    """Return the load metrics table, with one row per raw table and load day."""
    return lake.table("audit/load_metrics")


def start_load_metrics_stream(
    lake: Lakehouse, raw_streams: FeedTables, interval: str | None = None
) -> StreamingQuery:
    """Start a query that keeps `load_metrics_table` up to date from the raw streams.

    There is no watermark, because rows can arrive months late and must still be counted. Each micro-batch
    overwrites the entire (small) table, so retries are idempotent.
    """
    metrics_df = raw_audits.compute_daily_load_metrics(raw_streams)
    table = load_metrics_table(lake)
    with session_setting(
        lake.spark, "spark.sql.shuffle.partitions", METRIC_STATE_PARTITIONS
    ):
        return start(
            lake,
            "load_metrics",
            metrics_df,
            lambda df, _: table.overwrite(df),
            interval,
            "complete",
        )
