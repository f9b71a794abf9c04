"""Tests that post-shuffle tasks stay small under AQE partition coalescing, which is enabled by default."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import data_files
from wardscore.feeds import AUDIT_COLUMNS, EXPERIENCE
from wardscore.operators.frames import conform_to_schema
from wardscore.plans import silver
from wardscore.queries.views import Views
from wardscore.scratch import materialize
from wardscore.session import limit_shuffle_task_size, session_setting

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
N_ROWS = 9000

# Synthetic payload: 5 KB of incompressible text.
PAYLOAD_EXPR = (
    "array_join(transform(sequence(1, 40), n -> sha2(id || '/' || n, 512)), '')"
)


@pytest.fixture(autouse=True)
def large_tasks(spark):
    """Apply Spark's default partition sizing as on a large input, where the core count no longer reduces task size."""
    settings = {
        "spark.sql.shuffle.partitions": 32,
        ADVISORY_PARTITION_SIZE_KEY: "64MB",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture(scope="module")
def surveys(spark, tmp_path_factory):
    """Return views over 46 MB of survey rows, one per hospital, so all of the data is shuffled."""
    column_exprs = {
        "facility_id": F.col("id"),
        "hcahps_measure_id": F.lit("m"),
        "_ingest_ts": F.lit("2024-01-01"),
        "_batch_id": F.expr(PAYLOAD_EXPR),
    }
    schema = dict.fromkeys(EXPERIENCE.raw_columns, "string") | AUDIT_COLUMNS
    data_dir = tmp_path_factory.mktemp("surveys")
    raw_df = conform_to_schema(spark.range(N_ROWS).withColumns(column_exprs), schema)
    raw_df.write.parquet(str(data_dir / f"{EXPERIENCE.raw_table}.parquet"))
    return Views(spark, str(data_dir))


def assert_balanced_partitions(df):
    """Check partition sizes by writing one file per task, since a count would prune the payload before the shuffle."""
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in data_files(materialize(df, "spread"))
    ]
    assert sum(row_counts) == N_ROWS
    assert max(row_counts) < N_ROWS / 2


def test_large_history_is_not_coalesced_into_one_partition(surveys):
    assert_balanced_partitions(
        silver.deduplicate_and_validate(EXPERIENCE, surveys.raw(EXPERIENCE))
    )


def test_smaller_session_advisory_partition_size_is_preserved(spark):
    spark.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1m")
    limit_shuffle_task_size(spark, 0)
    assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1m"


@pytest.mark.parametrize("initial_partitions", [1, 32])
def test_national_quantile_input_is_balanced_for_any_initial_partition_count(
    spark, surveys, initial_partitions
):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.set(conf_key, initial_partitions)
    try:
        assert_balanced_partitions(
            surveys.measures(EXPERIENCE, needed=["top_box_percent"])
        )
        assert int(spark.conf.get(conf_key)) >= initial_partitions
    finally:
        spark.conf.unset(conf_key)
