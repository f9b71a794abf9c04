"""Build and update the curated tables from raw history."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardscore.feeds import DIRECTORY, MEASURE_FEEDS, Feed, FeedTables
from wardscore.functions.times import timestamp_literal
from wardscore.jobs.upsert import upsert
from wardscore.operators.frames import collect_bounded, union_all
from wardscore.operators.history import differs_from_previous
from wardscore.operators.latest import latest_per_key
from wardscore.operators.merge import semi_join
from wardscore.plans import silver
from wardscore.plans.raw_audits import with_standard_name
from wardscore.scratch import staged, staged_all
from wardscore.session import run_concurrently
from wardscore.sources.lakehouse import Lakehouse


def curate(
    lake: Lakehouse,
    feed: Feed,
    raw_df: DataFrame,
    now: datetime,
    dimension: DataFrame | None = None,
    vocabulary: DataFrame | None = None,
) -> int:
    """Upsert a feed's latest record per key into its curated table, and quarantine rejected rows.

    Measure feeds look up their state in `dimension`, which defaults to the stored hospital dimension. If
    `vocabulary` is given, they also get `standard_name` and `is_mapped`. Returns the number of rows merged.
    """
    if dimension is None and feed is not DIRECTORY:
        dimension = lake.curated(DIRECTORY).read()
    with staged(silver.deduplicate_and_validate(feed, raw_df)) as validated_df:
        return _write_curated(lake, feed, validated_df, now, dimension, vocabulary)


def curate_all(
    lake: Lakehouse,
    raw_dfs: FeedTables,
    now: datetime,
    vocabulary: DataFrame | None = None,
) -> dict[Feed, int]:
    """Curate all feeds concurrently, merging the dimension first. Returns the merged row count per feed."""
    with staged_all(
        {
            feed: silver.deduplicate_and_validate(feed, df)
            for feed, df in raw_dfs.items()
        }
    ) as validated_dfs:
        n_hospitals = _write_curated(
            lake, DIRECTORY, validated_dfs[DIRECTORY], now, None, None
        )
        dimension = lake.curated(DIRECTORY).read()
        merges = [
            partial(
                _write_curated,
                lake,
                feed,
                validated_dfs[feed],
                now,
                dimension,
                vocabulary,
            )
            for feed in MEASURE_FEEDS
        ]
        return {
            DIRECTORY: n_hospitals,
            **dict(
                zip(MEASURE_FEEDS, run_concurrently(lake.spark, merges), strict=True)
            ),
        }


def _write_curated(
    lake: Lakehouse,
    feed: Feed,
    sifted: DataFrame,
    now: datetime,
    dimension: DataFrame | None,
    vocabulary: DataFrame | None,
) -> int:
    accepted_df = silver.get_accepted_rows(sifted)
    if feed is not DIRECTORY:
        accepted_df = silver.with_state(accepted_df, dimension)
    accepted_df = accepted_df.withColumn("_silver_ts", timestamp_literal(now))
    if feed.measure_name and vocabulary is not None:
        accepted_df = with_standard_name(accepted_df, feed.measure_name, vocabulary)
    merge = partial(
        upsert, lake.curated(feed), accepted_df, feed.keys, assume_unique=True
    )
    n_merged, _ = run_concurrently(
        lake.spark,
        [
            merge,
            partial(lake.rejects(feed).overwrite, silver.get_rejected_rows(sifted)),
        ],
    )
    return n_merged


def read_latest_records(
    lake: Lakehouse,
    feed: Feed,
    hospitals_df: DataFrame | None = None,
    required_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read the latest record per key from a feed's incremental table, by default for all hospitals and attributes."""
    df = (
        lake.incremental(feed)
        .read()
        .drop(*silver.get_prunable_attributes(feed, required_columns))
    )
    if hospitals_df is not None:
        df = semi_join(df, hospitals_df, DIRECTORY.keys)
    return latest_per_key(df, feed.keys, silver.RECENCY_COLUMNS)


def compact_incremental_table(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Compact an incremental table to its latest record per key and read it back. Requires exclusive table access."""
    table = lake.incremental(feed)
    table.overwrite(read_latest_records(lake, feed))
    return table.read()


def merge_new_rows(lake: Lakehouse, feed: Feed, raw_df: DataFrame, run_no: int) -> None:
    """Update a feed's incremental table using only the raw rows above its high-water mark.

    The latest new record per key is appended, so no existing file is rewritten. The high-water mark is
    committed atomically with the records, so an interrupted run changes neither.
    """
    table = lake.incremental(feed)
    high_water_mark = table.notes().get("high_water_mark")
    if high_water_mark is not None:
        raw_df = raw_df.filter(
            F.col("_ingest_ts")
            > timestamp_literal(datetime.fromisoformat(high_water_mark))
        )
    max_ts_by_batch = dict(
        collect_bounded(
            raw_df.groupBy("_batch_id").agg(F.max("_ingest_ts")), "new batches"
        )
    )
    if not max_ts_by_batch and table.exists():
        return
    # Filter by batch ID for Parquet data skipping, as Spark cannot push down `timestamp_ntz` predicates.
    new_df = raw_df.filter(F.col("_batch_id").isin(list(max_ts_by_batch)))
    latest_df = silver.get_latest_records(feed, new_df).withColumn(
        "run_no", F.lit(run_no)
    )
    checkpoint = (
        {"high_water_mark": max(max_ts_by_batch.values()).isoformat()}
        if max_ts_by_batch
        else {}
    )
    table.append(latest_df, notes=checkpoint)


def merge_batches_in_order(
    lake: Lakehouse, raw_df: DataFrame, now: datetime
) -> DataFrame:
    """Rebuild the dimension as if batches were merged in order, then write and return one history row per merge.

    A later batch overwrites a hospital's row even if the existing row is newer. Comparing each row with
    the same hospital's row in its previous batch therefore gives the metrics for all merges in a single pass.
    """
    hospital_window = Window.partitionBy("hospital_id").orderBy("_batch_id")
    versions_df = silver.hospitals(raw_df, per=["_batch_id"]).withColumns(
        {
            "_silver_ts": timestamp_literal(now),
            "differs": differs_from_previous(DIRECTORY.attributes, hospital_window),
            "is_final": F.lead("_batch_id").over(hospital_window).isNull(),
        }
    )
    history_table = lake.table("audit/merge_history")
    with staged(versions_df) as staged_df:
        lake.curated(DIRECTORY).overwrite(
            staged_df.filter("is_final").drop("differs", "is_final")
        )
        history_table.overwrite(_compute_merge_metrics(staged_df, raw_df))
    return history_table.read()


def _compute_merge_metrics(versions_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compute metrics per raw batch, including batches with no rows to merge. Only the small aggregate is sorted."""
    all_batches_df = union_all(
        [
            versions_df.select("_batch_id", "hospital_id", "differs"),
            raw_df.select("_batch_id"),
        ]
    )
    n_source_rows = F.count("hospital_id")
    n_updated = F.count("differs")
    metrics_df = all_batches_df.groupBy("_batch_id").agg(
        n_source_rows.alias("source_rows"),
        (n_source_rows - n_updated).alias("inserted"),
        n_updated.alias("updated"),
        F.count_if("differs").alias("changed"),
    )
    batch_window = Window.orderBy("_batch_id")
    version = (F.row_number().over(batch_window) - 1).cast("long")
    return metrics_df.select(
        version.alias("version"),
        "*",
        F.sum("inserted").over(batch_window).alias("rows_total"),
    )
