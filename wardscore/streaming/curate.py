"""Incrementally update the curated tables and the scorecard from streams of raw rows.

Selecting the latest record per key is commutative, associative and idempotent. The stored records are
therefore the only streaming state, and no watermark is needed. A latest record with no value in its
`state` column is stored too, because it must still supersede older records that arrive late.

Each micro-batch only appends its own latest records. Call `compact_incremental_table` periodically,
between streaming runs.
"""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardscore.feeds import DIRECTORY, FEEDS, Feed, FeedTables
from wardscore.functions.times import timestamp_literal
from wardscore.jobs.curate import read_latest_records
from wardscore.jobs.upsert import replace_keys
from wardscore.operators.frames import from_rows
from wardscore.plans import scorecard, silver
from wardscore.scratch import staged
from wardscore.session import run_concurrently
from wardscore.sources import files
from wardscore.sources.lakehouse import SCORECARD, Lakehouse
from wardscore.streaming.runner import start

# Change log of hospital IDs, written by the curation streams and consumed by the scorecard stream.
CHANGED_HOSPITALS_PATH = "silver/touched_hospitals"


def read_curated_rows(
    lake: Lakehouse,
    feed: Feed,
    hospitals_df: DataFrame | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Read the curated rows produced so far by the feed's stream. Defaults to all hospitals and columns."""
    if not lake.incremental(feed).exists():
        return silver.clean_and_cast(feed, from_rows(lake.spark, [], feed.raw_schema))
    latest_df = read_latest_records(lake, feed, hospitals_df, columns)
    return latest_df.filter(silver.has_state()) if feed is DIRECTORY else latest_df


def upsert_curated_rows(lake: Lakehouse, feed: Feed, raw_df: DataFrame) -> None:
    """Append the latest record per key in `raw_df` to the incremental table. No existing data is read or rewritten.

    Hospital IDs are written to the change log only after the append, so consumers always find the new rows.
    The IDs are read from the new files, because every action on a micro-batch rereads and reparses all of it.
    """
    table = lake.incremental(feed)
    existing_files = set(files.list_names(lake.spark, table.path))
    table.append(silver.get_latest_records(feed, raw_df))
    new_files = set(files.list_names(lake.spark, table.path)) - existing_files
    new_df = table.read_files(
        sorted(name for name in new_files if name.endswith(".parquet"))
    )
    new_df.select("hospital_id").distinct().write.parquet(
        f"{lake.folder(CHANGED_HOSPITALS_PATH)}/{feed.name}", mode="append"
    )


def start_curation_stream(
    lake: Lakehouse, feed: Feed, raw_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the feed's raw stream, keeping the result of `read_curated_rows` up to date."""
    return start(
        lake,
        f"curate_{feed.name}",
        raw_df,
        lambda df, _: upsert_curated_rows(lake, feed, df),
        interval,
    )


def rebuild_scorecard_rows(
    lake: Lakehouse, hospitals_df: DataFrame, now: datetime
) -> None:
    """Rebuild the scorecard rows for the given hospitals, deleting any that no longer have a `state` value."""
    with staged(hospitals_df.distinct()) as changed_df:
        curated_dfs = {
            feed: read_curated_rows(
                lake, feed, changed_df, scorecard.get_source_columns(scorecard.MEASURES)
            )
            for feed in FEEDS
        }
        with staged(
            scorecard.build(curated_dfs, timestamp_literal(now))
        ) as scorecard_df:
            replace_keys(
                lake.serving(SCORECARD), changed_df, scorecard_df, DIRECTORY.keys
            )


def start_scorecard_stream(
    lake: Lakehouse, clock: Callable[[], datetime], interval: str | None = None
) -> StreamingQuery:
    """Start a query that rebuilds scorecard rows for hospitals in the change log, with timestamps from `clock`."""
    folder = lake.folder(CHANGED_HOSPITALS_PATH)
    files.ensure_folder(lake.spark, folder)
    changed_df = lake.spark.readStream.schema("hospital_id string").parquet(
        folder, recursiveFileLookup=True
    )
    return start(
        lake,
        "scorecard",
        changed_df,
        lambda df, _: rebuild_scorecard_rows(lake, df, clock()),
        interval,
    )


def catch_up_scorecard(lake: Lakehouse, raw_streams: FeedTables, now: datetime) -> None:
    """Curate all available data from the raw streams, update the scorecard, then stop."""
    queries = [
        start_curation_stream(lake, feed, stream_df)
        for feed, stream_df in raw_streams.items()
    ]
    run_concurrently(lake.spark, [query.awaitTermination for query in queries])
    start_scorecard_stream(lake, lambda: now).awaitTermination()
