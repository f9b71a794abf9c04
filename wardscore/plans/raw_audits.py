"""Raw-layer audits: load history and data quality.

Each audit aggregates first, so window functions only run over one row per batch.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.feeds import HOSPITAL_ID, READMISSIONS, Feed, FeedTables, source_columns
from wardscore.functions.numbers import parse_whole
from wardscore.functions.text import is_withheld
from wardscore.operators.checks import WARN, exceeds_share, run_checks, volume_check
from wardscore.operators.frames import union_with_label
from wardscore.plans.quality import MAX_READMISSION_NULL_RATE

# Maximum relative change in row count from the previous batch that does not trigger a warning.
VOLUME_TOLERANCE = 0.10

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def map_raw_tables(
    raw: FeedTables, transform: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each raw table and union the results, labelled with `table_name`."""
    return union_with_label(
        {feed.raw_table: transform(feed, df) for feed, df in raw.items()}, "table_name"
    )


def count_rows_per_batch(raw: FeedTables) -> DataFrame:
    """Count rows per feed and batch, including duplicates and rows with missing keys."""
    batches = union_with_label(
        {feed.name: df.select("_batch_id") for feed, df in raw.items()}, "source"
    )
    return batches.groupBy("source", "_batch_id").agg(F.count("*").alias("n_rows"))


def summarize_loads(raw: FeedTables) -> DataFrame:
    """Return the row count, batch count and latest load time of each raw table, including empty tables."""
    aggregations = [
        F.count("*").alias("n"),
        F.count_distinct("_batch_id").alias("batches"),
        F.max("_ingest_ts").alias("latest"),
    ]
    summaries = {
        f"_{feed.name.removeprefix('hospital_')}": df.agg(*aggregations)
        for feed, df in raw.items()
    }
    return union_with_label(summaries, "tbl").orderBy("tbl")


def build_write_history(raw: FeedTables) -> DataFrame:
    """List each batch as a numbered version of its table, with its load times, file count and row counts."""
    audit_df = map_raw_tables(
        raw, lambda _, df: df.select("_batch_id", "_ingest_ts", "_source_file")
    )
    batches = audit_df.groupBy("table_name", "_batch_id").agg(
        F.min("_ingest_ts").alias("first_ts"),
        F.max("_ingest_ts").alias("last_ts"),
        F.count_distinct("_source_file").alias("n_files"),
        F.count("*").alias("rows_added"),
    )
    version_window = Window.partitionBy("table_name").orderBy("first_ts", "_batch_id")
    return batches.select(
        "table_name",
        (F.row_number().over(version_window) - 1).cast("long").alias("version"),
        *batches.columns[1:],
        F.sum("rows_added").over(version_window).alias("rows_total"),
    )


def profile_columns(raw: FeedTables) -> DataFrame:
    """Profile each raw table's source columns: null, blank and suppressed counts, and maximum value length."""

    def build_column_stats(position: int, name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.trim(value) == "").alias("n_blank"),
            F.count_if(is_withheld(value)).alias("n_withheld"),
            F.max(F.length(value)).alias("max_length"),
        )

    def profile_table(_: Feed, df: DataFrame) -> DataFrame:
        column_stats = [
            build_column_stats(position, name)
            for position, name in enumerate(source_columns(df.schema), 1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return map_raw_tables(raw, profile_table)


def estimate_facility_coverage(raw: FeedTables) -> DataFrame:
    """Estimate distinct facilities per batch and to date. The running count merges HLL sketches to avoid a rescan."""
    facilities = map_raw_tables(
        raw, lambda _, df: df.select("_batch_id", "facility_id")
    )
    batches = facilities.groupBy("table_name", "_batch_id").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(HOSPITAL_ID.value(), SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("table_name").orderBy("_batch_id")
    )
    return batches.select(
        "table_name",
        "_batch_id",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_facilities"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_facilities_to_date"),
    )


def compute_daily_load_metrics(raw: FeedTables) -> DataFrame:
    """Count rows per table and load date: total, missing a facility ID, and not loaded on their batch's date.

    The raw tables may be streaming DataFrames.
    """
    loads = map_raw_tables(
        raw, lambda _, df: df.select("facility_id", "_ingest_ts", "_batch_id")
    )
    is_date_mismatch = F.date_format("load_date", "yyyyMMdd") != F.col(
        "_batch_id"
    ).substr(1, 8)
    return (
        loads.withColumn("load_date", F.col("_ingest_ts").cast("date"))
        .groupBy("table_name", "load_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(HOSPITAL_ID.value().isNull()).alias("n_missing_id"),
            F.count_if(is_date_mismatch).alias("n_off_day"),
            F.max("_ingest_ts").alias("latest_ts"),
        )
    )


def audit_facility_ids(raw: FeedTables) -> DataFrame:
    """List each raw facility ID with its normalized form and the value a numeric cast would produce."""
    ids = map_raw_tables(raw, lambda _, df: df.select("facility_id")).filter(
        F.col("facility_id").isNotNull()
    )
    id_counts = ids.groupBy("facility_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("table_name").alias("n_feeds")
    )
    return id_counts.select(
        F.col("facility_id").alias("raw_id"),
        HOSPITAL_ID.value().alias("hospital_id"),
        parse_whole(F.col("facility_id")).cast("string").alias("numeric_id"),
        "n_rows",
        "n_feeds",
    )


def with_standard_name(
    df: DataFrame, name_column: str, vocabulary: DataFrame
) -> DataFrame:
    """Add `standard_name` (the vocabulary's canonical name, falling back to the trimmed name) and `is_mapped`."""
    name = F.trim(name_column)
    return df.join(vocabulary, F.lower(name) == vocabulary["spelling"], "left").select(
        *df.columns,
        F.coalesce("canonical_name", name).alias("standard_name"),
        F.col("canonical_name").isNotNull().alias("is_mapped"),
    )


def compute_vocabulary_coverage(raw: FeedTables, vocabulary: DataFrame) -> DataFrame:
    """Count rows and spellings per measure and standard name. Only distinct spellings are joined to the vocabulary."""
    names_by_feed = {
        feed.name: df.select(
            feed.field(feed.measure_id).value().alias("measure_id"),
            F.col(feed.measure_name).alias("name"),
        )
        for feed, df in raw.items()
    }
    spelling_counts = (
        union_with_label(names_by_feed, "feed")
        .groupBy("feed", "measure_id", "name")
        .count()
    )
    return (
        with_standard_name(spelling_counts, "name", vocabulary)
        .groupBy("feed", "measure_id", "standard_name", "is_mapped")
        .agg(F.sum("count").alias("n_rows"), F.count("name").alias("n_spellings"))
    )


def find_unparsed_values(raw: FeedTables) -> DataFrame:
    """Find raw values that parse to null, excluding suppression markers."""

    def get_parse_failures(feed: Feed, df: DataFrame) -> DataFrame:
        failure_conditions = {
            field.source: ~is_withheld(F.col(field.source)) & field.value().isNull()
            for field in feed.parsed_fields
        }
        values = [
            F.when(is_unparsed, F.col(name)).alias(name)
            for name, is_unparsed in failure_conditions.items()
        ]
        failed_df = df.filter(reduce(or_, failure_conditions.values()))
        return failed_df.unpivot(
            "_batch_id", values, "column_name", "raw_value"
        ).dropna(subset=["raw_value"])

    return (
        map_raw_tables(raw, get_parse_failures)
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("_batch_id").alias("first_batch_id"),
            F.max("_batch_id").alias("last_batch_id"),
        )
    )


def find_batch_duplicates(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys within each batch and flag those with conflicting raw values."""
    keys = [feed.field(key).value().alias(key) for key in feed.keys]
    value_columns = [
        field.source for field in feed.parsed_fields if field.name not in feed.keys
    ]
    keyed_df = raw_df.select("_batch_id", *keys, *value_columns).dropna(
        subset=list(feed.keys)
    )
    return (
        keyed_df.groupBy(keyed_df.columns)
        .count()
        .groupBy("_batch_id", *feed.keys)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
        .withColumn("is_conflict", F.col("n_versions") > 1)
    )


def check_primary_keys(raw: FeedTables) -> DataFrame:
    """Run the primary key check on each batch, comparing keys as raw, uncleaned strings."""

    def check_table(feed: Feed, df: DataFrame) -> DataFrame:
        return run_checks(
            df,
            primary_key=[feed.field(key).source for key in feed.keys],
            by=["_batch_id"],
        )

    return map_raw_tables(raw, check_table).drop("detail")


def check_batch_volumes(
    raw: FeedTables, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Warn on each batch whose row count differs from the previous batch's by more than `tolerance`."""
    batches = map_raw_tables(raw, lambda _, df: df.select("_batch_id"))
    row_counts = batches.groupBy("table_name", "_batch_id").agg(
        F.count("*").alias("n_rows")
    )
    return volume_check(row_counts, ["table_name"], "_batch_id", tolerance)


def check_latest_batch_volume(raw: FeedTables) -> DataFrame:
    """Return one check result per raw table, comparing the row counts of its last two batches. Empty tables pass."""

    def check_feed(feed: Feed) -> DataFrame:
        detail = F.concat_ws(
            " after ", F.concat("n_rows", F.lit(" rows")), "previous_rows"
        )
        return check_batch_volumes({feed: raw[feed]}).agg(
            F.lit("volume(_batch_id)").alias("check_name"),
            F.lit(WARN).alias("severity"),
            F.coalesce(F.max_by("result", "_batch_id"), F.lit("pass")).alias("result"),
            F.lit(0).cast("long").alias("rows_failed"),
            F.coalesce(F.max_by(detail, "_batch_id"), F.lit("no rows")).alias("detail"),
        )

    return union_with_label(
        {feed.raw_table: check_feed(feed) for feed in raw}, "table_name"
    )


def check_null_rate_by_batch(
    raw_df: DataFrame, max_null_rate: float = MAX_READMISSION_NULL_RATE
) -> DataFrame:
    """Check the null rate of readmission rates per batch and measure, with a separate count of suppressed values."""
    rate_field = READMISSIONS.field("predicted_readmission_rate")
    counts = raw_df.groupBy(
        "_batch_id", READMISSIONS.field("measure_id").value().alias("measure_id")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(rate_field.value().isNull()).alias("rows_failed"),
        F.count_if(is_withheld(F.col(rate_field.source))).alias("n_suppressed"),
    )
    n_failed = F.col("rows_failed")
    n_rows = F.col("n_rows")
    result = F.when(exceeds_share(n_failed, n_rows, max_null_rate), "fail").otherwise(
        "pass"
    )
    return counts.withColumns({"null_rate": n_failed / n_rows, "result": result})
