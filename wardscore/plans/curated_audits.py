"""Curated-layer audits: row count reconciliation, lineage, profiling, and orphaned or stale records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import (
    CARE,
    DIRECTORY,
    EXPERIENCE,
    MEASURE_FEEDS,
    READMISSIONS,
    Feed,
    FeedTables,
)
from wardscore.functions.numbers import parse_number
from wardscore.functions.text import is_withheld, key_text
from wardscore.functions.times import elapsed_days
from wardscore.operators.frames import union_with_label, union_all
from wardscore.operators.latest import latest_per_key, top_per_group
from wardscore.operators.merge import semi_join
from wardscore.plans import scorecard, silver
from wardscore.plans.quality import MAX_AGE_DAYS
from wardscore.plans.raw_audits import map_raw_tables, with_standard_name


def reconcile_row_counts(raw: FeedTables) -> DataFrame:
    """Reconcile row counts per batch, counting each raw row once as bad key, superseded, missing state or curated."""

    def count_outcomes(feed: Feed, df: DataFrame) -> DataFrame:
        bronze_counts = df.groupBy("_batch_id").agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(~silver.has_key(feed)).alias("bad_key_rows"),
        )
        is_valid = silver.has_state() if feed is DIRECTORY else F.lit(True)
        latest_counts = (
            silver.get_latest_records(feed, df, needed=["state"])
            .groupBy("_batch_id")
            .agg(
                F.count_if(~is_valid).alias("no_state_rows"),
                F.count_if(is_valid).alias("silver_rows"),
            )
        )
        return union_all([bronze_counts, latest_counts])

    n_bronze, n_bad_key, n_no_state, n_silver = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("bronze_rows", "bad_key_rows", "no_state_rows", "silver_rows")
    )
    return (
        map_raw_tables(raw, count_outcomes)
        .groupBy("table_name", "_batch_id")
        .agg(
            n_bronze.alias("bronze_rows"),
            n_bad_key.alias("bad_key_rows"),
            (n_bronze - n_bad_key - n_no_state - n_silver).alias("superseded_rows"),
            n_no_state.alias("no_state_rows"),
            n_silver.alias("silver_rows"),
        )
    )


def find_orphan_facilities(raw: FeedTables) -> DataFrame:
    """Find facilities that have measures but no dimension row, with the reason: 'never_listed' or 'no_state'."""
    count_columns = {
        READMISSIONS: "readmission_rows",
        EXPERIENCE: "experience_rows",
        CARE: "care_rows",
    }
    hospital_ids = {
        name: silver.get_latest_records(feed, raw[feed], needed=()).select(
            "hospital_id"
        )
        for feed, name in count_columns.items()
    }
    measure_counts = (
        union_with_label(hospital_ids, "column")
        .groupBy("hospital_id")
        .agg(
            *[
                F.count_if(F.col("column") == name).alias(name)
                for name in count_columns.values()
            ]
        )
    )
    directory_df = silver.get_latest_records(
        DIRECTORY, raw[DIRECTORY], needed=["state"]
    )
    reason = F.when(F.col("_batch_id").isNull(), "never_listed").otherwise("no_state")
    orphans = measure_counts.join(directory_df, "hospital_id", "left").filter(
        ~silver.has_state()
    )
    return orphans.select(
        "hospital_id", reason.alias("reason"), *count_columns.values()
    )


def find_stale_hospitals(
    curated: FeedTables, now: datetime, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Find hospitals whose latest row in a table is too old. Merges never delete, so closed hospitals remain."""
    aggregations = [
        F.max("_ingest_ts").alias("newest_ts"),
        F.count("*").alias("n_rows"),
    ]
    latest_loads = {
        feed.curated_table: df.groupBy("hospital_id").agg(*aggregations)
        for feed, df in curated.items()
    }
    age_df = union_with_label(latest_loads, "table_name").withColumn(
        "age_days", elapsed_days(F.col("newest_ts"), now)
    )
    stale_df = age_df.filter(F.col("age_days") > max_age_days)
    return stale_df.select(
        "table_name", "hospital_id", "newest_ts", "age_days", "n_rows"
    )


def build_measure_catalog(curated: FeedTables, vocabulary: DataFrame) -> DataFrame:
    """List each curated measure with its number of reporting hospitals and its most frequent standard name.

    Names mapped by the vocabulary take precedence over unmapped ones. Ties are broken by name, ascending.
    """
    measure_keys = ["table_name", "measure_id"]
    tables = {
        feed.curated_table: df.select(
            feed.measure_id, feed.measure_name, "hospital_id", "_ingest_ts"
        ).toDF("measure_id", "name", "hospital_id", "_ingest_ts")
        for feed, df in curated.items()
    }
    measures_df = union_with_label(tables, "table_name")
    coverage_df = measures_df.groupBy(*measure_keys).agg(
        F.count_distinct("hospital_id").alias("n_hospitals"),
        F.max("_ingest_ts").alias("newest_ts"),
    )
    spelling_counts = with_standard_name(
        measures_df.groupBy(*measure_keys, "name").count(), "name", vocabulary
    )
    name_counts = spelling_counts.groupBy(
        *measure_keys, "standard_name", "is_mapped"
    ).agg(F.sum("count").alias("n_rows"))
    top_names = top_per_group(
        name_counts,
        measure_keys,
        [F.desc("is_mapped"), F.desc("n_rows"), F.asc_nulls_last("standard_name")],
        1,
    )
    return top_names.drop("n_rows", "position").join(coverage_df, measure_keys)


def profile_care_scores(care_df: DataFrame) -> DataFrame:
    """Count each care measure's missing, suppressed, numeric and text scores, with the numeric min, max and mean."""
    score = F.col("score")
    n_rows = F.count("*")
    n_numeric = F.count("number")
    n_missing = F.count_if(key_text(score).isNull())
    n_suppressed = F.count_if(is_withheld(score))
    return (
        care_df.withColumn("number", parse_number(score, "double"))
        .groupBy("measure_id")
        .agg(
            n_rows.alias("n_rows"),
            n_missing.alias("n_missing"),
            n_suppressed.alias("n_suppressed"),
            n_numeric.alias("n_numeric"),
            (n_rows - n_missing - n_suppressed - n_numeric).alias("n_text"),
            F.min("number").alias("min_score"),
            F.max("number").alias("max_score"),
            F.avg("number").alias("avg_score"),
        )
    )


def build_scorecard_lineage(raw: FeedTables) -> DataFrame:
    """Trace each scorecard measure value to the batches and source files that contributed to it."""

    def get_contributing_rows(feed: Feed) -> DataFrame:
        measures = [measure for measure in scorecard.MEASURES if measure.feed is feed]
        needed = [measure.source for measure in measures]
        df = silver.clean_and_cast(
            feed, raw[feed], keep=["_source_file"], needed=needed
        )
        df = df.filter(scorecard.measure_filter(measures, feed)).dropna(
            subset=list(feed.keys)
        )
        content = F.struct(*[name for name in feed.attributes if name in df.columns])
        per_load_df = df.groupBy(*feed.keys, *silver.RECENCY_COLUMNS).agg(
            F.max(content).alias("content"), F.min("_source_file").alias("_source_file")
        )
        latest_df = latest_per_key(
            per_load_df, feed.keys, silver.RECENCY_COLUMNS
        ).select("*", "content.*")
        values = [
            measure.value().cast("double").alias(measure.column) for measure in measures
        ]
        return latest_df.unpivot(
            ["hospital_id", *silver.RECENCY_COLUMNS, "_source_file"],
            values,
            "metric",
            "value",
        )

    contributing_df = union_all(map(get_contributing_rows, MEASURE_FEEDS)).filter(
        F.col("value").isNotNull()
    )
    return (
        semi_join(
            contributing_df, silver.hospitals(raw[DIRECTORY], needed=()), DIRECTORY.keys
        )
        .groupBy("hospital_id", "metric", "_batch_id", "_source_file")
        .agg(
            F.count("*").alias("n_values"), F.max("_ingest_ts").alias("last_ingest_ts")
        )
    )
