"""Tests that the data volume per task stays bounded, even with Spark's default configuration."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import data_files
from wardscore.feeds import AUDIT_COLUMNS, EXPERIENCE
from wardscore.operators.frames import conform_to_schema
from wardscore.operators.layout import cluster_by_partition
from wardscore.queries import storage
from wardscore.scratch import materialize
from wardscore.session import limit_scan_task_size, session_setting
from wardscore.sources.inputs import Inputs

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
N_ROWS = 60_000


@pytest.fixture
def large_splits(spark):
    """Simulate the file splits of a large input, where the core count no longer reduces the split size."""
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "128MB"):
        spark.conf.set("spark.sql.files.minPartitionNum", 1)
        yield
        spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Return an input directory with one day of survey rows in a single 30 MB file."""
    values = {
        "facility_id": F.col("id"),
        "hcahps_measure_id": F.lit("m"),
        "hcahps_question": F.concat(
            *[F.sha2(F.concat_ws("/", "id", F.lit(part)), 512) for part in range(4)]
        ),
        "_ingest_ts": F.lit("2024-01-01"),
        "_batch_id": F.lit("b1"),
    }
    schema = dict.fromkeys(EXPERIENCE.raw_columns, "string") | AUDIT_COLUMNS
    raw_df = conform_to_schema(spark.range(0, N_ROWS, 1, 1).withColumns(values), schema)
    input_dir = tmp_path_factory.mktemp("large")
    raw_df.write.option("parquet.block.size", 2**20).parquet(
        str(input_dir / f"{EXPERIENCE.raw_table}.parquet")
    )
    return str(input_dir)


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("read", [Inputs.raw, Inputs.raw_as_stored])
def test_large_raw_file_is_scanned_by_multiple_tasks(
    spark, large_dir, large_splits, read
):
    assert max_partition_rows(read(Inputs(spark, large_dir), EXPERIENCE)) < N_ROWS / 3


def test_file_written_by_single_task_is_splittable(
    spark, lake, large_dir, large_splits
):
    df = spark.read.parquet(f"{large_dir}/{EXPERIENCE.raw_table}.parquet")
    table = lake.table("t")
    (materialized_file,) = data_files(materialize(df, "copy"))
    assert pq.ParquetFile(materialized_file).num_row_groups > 2
    table.overwrite(df)
    assert len(data_files(table.read())) == 1
    assert max_partition_rows(table.read()) < N_ROWS / 3


def test_limit_scan_task_size_preserves_smaller_session_setting(spark):
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "1m"):
        limit_scan_task_size(spark)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"


def test_large_state_partitions_are_sorted_with_one_task_per_file(spark):
    df = spark.range(24_000).selectExpr("id AS hospital_id", "string(id % 6) AS state")
    assert (
        max_partition_rows(cluster_by_partition(df, "state", ["hospital_id"], 1000))
        < 1500
    )


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, large_dir, large_splits
):
    (partition_stats,) = storage.layout_profile(spark, large_dir).collect()
    assert partition_stats.n_rows == N_ROWS
    assert partition_stats.largest_file_bytes < partition_stats.n_bytes / 3


def test_date_partitioned_write_avoids_sort(spark, large_dir, write_sorts):
    (partition_stats,) = storage.layout_profile(spark, large_dir).collect()
    assert partition_stats.n_rows == N_ROWS
    assert write_sorts == [False]


def test_state_partitions_near_target_file_size_use_separate_tasks(spark):
    df = spark.range(10_800).selectExpr("id AS hospital_id", "string(id % 12) AS state")
    with session_setting(spark, "spark.sql.shuffle.partitions", 2):
        assert (
            max_partition_rows(cluster_by_partition(df, "state", ["hospital_id"], 1000))
            == 900
        )
        assert (
            max_partition_rows(cluster_by_partition(df, "state", ["hospital_id"], 3000))
            == 2700
        )


def test_clustered_write_does_not_duplicate_key_columns_in_sort(spark, capsys):
    df = spark.range(10).selectExpr(
        "string(id) AS hospital_id", "string(id % 2) AS state"
    )
    cluster_by_partition(df, "state", ["state", "hospital_id"], 1000).explain(
        "formatted"
    )
    (sort_input,) = re.findall(r"\) Sort\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", sort_input) == ["hospital_id", "state"]
