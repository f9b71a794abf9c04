"""Tests that the shuffle partition count scales with table size, even if the session's initial setting is low."""

from functools import cache

import pytest
from pyspark.sql import functions as F

from wardscore.feeds import AUDIT_COLUMNS, CARE, EXPERIENCE, READMISSIONS
from wardscore.operators.frames import conform_to_schema
from wardscore.plans import quality, silver
from wardscore.queries.views import Views
from wardscore.session import SCAN_TASK_BYTES, limit_shuffle_task_size, session_setting

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
N_ROWS = 6000


@pytest.fixture(autouse=True)
def narrow_shuffles(spark):
    """Start with one shuffle partition, too few for the test tables, and disable AQE coalescing."""
    with (
        session_setting(spark, SHUFFLE_PARTITIONS_KEY, 1),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return a factory for Views over 30 MB of synthetic feed data, with one row per hospital."""

    @cache
    def build_views(feed):
        values = {
            "facility_id": F.col("id"),
            feed.measure_id: F.lit("m"),
            "start_date": F.lit("07/01/2020"),
            "_source_file": F.expr(
                "array_join(transform(sequence(1, 40), n -> sha2(id || '/' || n, 512)), '')"
            ),
            "_ingest_ts": F.lit("2024-01-01"),
            "_batch_id": F.lit("b1"),
        }
        schema = dict.fromkeys(feed.raw_columns, "string") | AUDIT_COLUMNS
        input_dir = tmp_path_factory.mktemp("large")
        raw_df = conform_to_schema(spark.range(N_ROWS).withColumns(values), schema)
        raw_df.write.parquet(str(input_dir / f"{feed.raw_table}.parquet"))
        return Views(spark, str(input_dir))

    return build_views


def assert_balanced_partitions(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == N_ROWS
    assert max(sizes) < N_ROWS / 3


def test_shuffle_partitions_scale_with_largest_table(spark):
    for n_scan_tasks, expected in [(0, 1), (10, 10), (60, 60), (10, 60)]:
        limit_shuffle_task_size(spark, n_scan_tasks * SCAN_TASK_BYTES)
        assert int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == expected


def test_large_care_deduplication_has_balanced_partitions(large):
    assert_balanced_partitions(
        silver.deduplicate_and_validate(CARE, large(CARE).raw(CARE))
    )


def test_large_patient_experience_deduplication_has_balanced_partitions(large):
    assert_balanced_partitions(
        silver.deduplicate_and_validate(EXPERIENCE, large(EXPERIENCE).raw(EXPERIENCE))
    )


def test_large_readmissions_deduplication_has_balanced_partitions(large):
    assert_balanced_partitions(
        silver.deduplicate_and_validate(
            READMISSIONS, large(READMISSIONS).raw(READMISSIONS)
        )
    )


def test_large_stored_table_aggregation_has_balanced_partitions(spark, lake, large):
    table = lake.table("t")
    table.overwrite(spark.read.parquet(large(CARE).path(CARE.raw_table)))
    assert_balanced_partitions(table.read().groupBy("facility_id").count())


def test_large_linked_table_deduplication_has_balanced_partitions(lake, large):
    lake.raw(CARE).link(large(CARE).path(CARE.raw_table))
    assert_balanced_partitions(
        silver.deduplicate_and_validate(CARE, lake.raw(CARE).read())
    )


def test_quality_check_input_has_balanced_partitions(large):
    curated_tables = silver.build_curated_tables(
        large(READMISSIONS).raw_tables([READMISSIONS]), needed=quality.CHECKED_COLUMNS
    )
    assert_balanced_partitions(curated_tables[READMISSIONS])


def test_national_quantile_input_has_balanced_partitions(large):
    assert_balanced_partitions(
        large(EXPERIENCE).measures(EXPERIENCE, needed=["top_box_percent"])
    )
