"""Tests for table storage: atomic writes, upserts, file layout and compaction."""

from collections import defaultdict
from contextlib import suppress
from dataclasses import replace
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches,
    assert_plain_parquet,
    connect_duckdb,
    data_files,
    collect_sorted_rows,
)
from wardscore.errors import DuplicateKeyError, MissingTableError, SchemaMismatchError
from wardscore.feeds import AUDIT_COLUMNS, CARE, DIRECTORY
from wardscore.jobs.upsert import upsert
from wardscore.operators.frames import conform_to_schema, from_rows
from wardscore.queries import storage
from wardscore.sources import files as file_operations
from wardscore.sources.lakehouse import get_cluster_columns


@pytest.fixture
def rows(spark):
    return lambda *values: from_rows(
        spark, values, "key int, state string, value string"
    )


@pytest.fixture
def hospitals(spark):
    """Return 30,000 hospitals, skewed so that two thirds are in one state."""
    return spark.range(0, 30_000, numPartitions=6).select(
        F.md5(F.col("id").cast("string")).alias("hospital_id"),
        F.element_at(
            F.lit(["VA", "VA", "VA", "VA", "007", None]),
            (F.col("id") % 6 + 1).cast("int"),
        ).alias("state"),
        (2020 + F.col("id") % 5).cast("int").alias("year"),
    )


def test_reading_missing_table_raises(lake):
    with pytest.raises(MissingTableError, match="nowhere"):
        lake.table("nowhere").read()


def test_table_directory_contains_only_current_rows(lake, rows, spark):
    table = lake.table("t")
    assert table.overwrite(rows((1, "VA", "a")), notes={"step": 1}) == 1
    table.append(rows((2, "VA", "b")).select("value", "state", "key"))
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [
        (1, "VA", "a"),
        (2, "VA", "b"),
    ]
    table.overwrite(spark.range(3))
    assert (table.read().columns, table.notes()) == (["id"], {"step": 1})
    assert_plain_parquet(table)


def test_replace_partitions_is_atomic_when_any_rename_fails(lake, rows, monkeypatch):
    table = lake.table("t", "state")
    original_move = file_operations.move
    table.overwrite(
        rows((0, "OH", "kept"), (1, "TX", "0"), (2, "VA", "0")), notes={"write": 0}
    )
    for fail_at in range(10):
        rename_counter = count()

        def failing_move(*args, fail_at=fail_at, rename_counter=rename_counter):
            if next(rename_counter) == fail_at:
                raise OSError("power cut")
            original_move(*args)

        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(file_operations, "move", failing_move)
            updates_df = rows((1, "TX", f"{fail_at}"), (2, "VA", f"{fail_at}"))
            table.replace_partitions(updates_df, ["TX", "VA"], notes={"write": fail_at})
        assert collect_sorted_rows(table.read(), "value") == [
            (f"{fail_at}",),
            (f"{fail_at}",),
            ("kept",),
        ]
        assert table.notes() == {"write": fail_at}
    assert next(rename_counter) <= fail_at


def test_partition_values_round_trip_as_strings(lake, rows):
    states = ["007", "1e3", "a/b=%41", "{*}", "é", None]
    table = lake.serving("t")
    table.overwrite(rows(*[(key, state, "") for key, state in enumerate(states)]))
    assert collect_sorted_rows(table.read(), "key", "state") == list(enumerate(states))
    assert table.partitions() == set(states)
    upsert(
        table, rows(*[(key, state, "new") for key, state in enumerate(states)]), ["key"]
    )
    assert collect_sorted_rows(table.read(), "value") == [("new",)] * len(states)


def test_append_rejects_schema_mismatch(lake, rows):
    table = lake.table("t")
    table.overwrite(rows((1, "VA", "a")))
    with pytest.raises(SchemaMismatchError):
        table.append(rows((2, "VA", "b")).withColumn("surprise", F.lit(1)))


def test_upsert_replaces_matched_rows_inserts_new_rows_and_is_idempotent(lake, rows):
    table = lake.table("t")
    upsert(table, rows((1, "VA", "a"), (2, "VA", "b")), ["key"])
    for _ in range(2):
        assert upsert(table, rows((2, "TX", None), (3, "VA", "d")), ["key"]) == 2
        assert collect_sorted_rows(table.read()) == [
            (1, "VA", "a"),
            (2, "TX", None),
            (3, "VA", "d"),
        ]
    assert_plain_parquet(table)


def test_upsert_never_matches_null_keys(lake, rows):
    table = lake.table("t")
    for value in "ab":
        upsert(table, rows((None, "VA", value)), ["key"])
    assert collect_sorted_rows(table.read(), "value") == [("a",), ("b",)]


def test_rejected_or_failed_upsert_leaves_table_unchanged(lake, rows):
    table = lake.table("t")
    upsert(table, rows((1, "VA", "a")), ["key"])
    with pytest.raises(DuplicateKeyError):
        upsert(table, rows((1, "VA", "b"), (1, "VA", "c")), ["key"])
    failing_table = lake.table(
        "t", arrange=lambda df: df.filter(F.assert_true(F.col("key") != 1).isNull())
    )
    with pytest.raises(PySparkException):
        upsert(failing_table, rows((1, "VA", "b"), (2, "VA", "c")), ["key"])
    assert collect_sorted_rows(table.read()) == [(1, "VA", "a")]


def test_upsert_rewrites_only_affected_partitions(lake, rows):
    table = lake.serving("t")
    upsert(table, rows((1, "VA", "a"), (2, "TX", "b"), (3, "OH", "c")), ["key"])
    unaffected_files = data_files(table.read(partitions=["OH"]))
    upsert(table, rows((1, "TX", "moved")), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (1, "TX", "moved"),
        (2, "TX", "b"),
        (3, "OH", "c"),
    ]
    assert table.partitions() == {"TX", "OH"}
    assert data_files(table.read(partitions=["OH"])) == unaffected_files


def test_single_row_upsert_rewrites_one_file(lake, hospitals):
    table = replace(lake, rows_per_file=4000).curated(DIRECTORY)
    table.overwrite(hospitals)
    files_before = set(data_files(table.read()))
    upsert(table, hospitals.limit(1).withColumn("year", F.lit(1999)), ["hospital_id"])
    assert (len(files_before), len(files_before - set(data_files(table.read())))) == (
        9,
        1,
    )
    assert collect_sorted_rows(table.read().groupBy(F.col("year") == 1999).count()) == [
        (False, 29_999),
        (True, 1),
    ]


def test_get_cluster_columns():
    assert get_cluster_columns(["hospital_id", "provider_id", "state"]) == [
        "state",
        "provider_id",
    ]
    assert get_cluster_columns(["hospital_id", "state"]) == ["state", "hospital_id"]
    assert get_cluster_columns(["state", "city"]) == ["state"]
    assert get_cluster_columns(["hospital_id"]) == []


def test_clustered_files_are_sorted_and_do_not_overlap(lake, hospitals):
    table = replace(lake, rows_per_file=4000).curated(DIRECTORY)
    table.overwrite(hospitals)
    ids_by_file = {
        path: pq.ParquetFile(path).read()["hospital_id"].to_pylist()
        for path in data_files(table.read())
    }
    file_keys = sorted(
        [(path.parent.name, hospital_id) for hospital_id in ids]
        for path, ids in ids_by_file.items()
    )
    assert all(keys == sorted(keys) for keys in file_keys)
    assert all(lower[-1] <= upper[0] for lower, upper in pairwise(file_keys))
    assert sum(keys[-1][0] == "state=VA" for keys in file_keys) > 1


def test_large_facility_is_split_across_multiple_files(lake, hospitals):
    table = replace(lake, rows_per_file=8000).curated(CARE)
    table.overwrite(
        hospitals.selectExpr(
            "'VA' AS state", "'chain' AS hospital_id", "hospital_id AS measure_id"
        )
    )
    assert (
        max(pq.ParquetFile(path).metadata.num_rows for path in data_files(table.read()))
        < hospitals.count() / 2
    )


def test_serving_files_are_sorted_by_year_and_hospital(lake, hospitals):
    table = lake.serving("t")
    table.overwrite(hospitals)
    for path in data_files(table.read()):
        keys = [
            (row["year"], row["hospital_id"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_compaction_writes_one_file_per_state_for_large_uneven_partitions(
    spark, tmp_path
):
    row_id = F.col("id")
    values = {
        "facility_id": row_id,
        "facility_name": F.concat(
            *[F.sha2(F.concat_ws("/", row_id, F.lit(part)), 512) for part in range(8)]
        ),
        "state": F.when(row_id < 30_000, "VA")
        .when(row_id < 50_000, "TX")
        .otherwise("OH"),
        "_ingest_ts": F.lit("2024-01-01"),
        "_batch_id": row_id % 8,
    }
    schema = dict.fromkeys(DIRECTORY.raw_columns, "string") | AUDIT_COLUMNS
    raw_df = conform_to_schema(spark.range(65_000).withColumns(values), schema)
    raw_df.write.parquet(str(tmp_path / f"{DIRECTORY.raw_table}.parquet"))
    compacted = storage.compact_zorder(spark, str(tmp_path))
    assert [path.parent.name for path in data_files(compacted)] == [
        "state=OH",
        "state=TX",
        "state=VA",
    ]
    assert all(path.stat().st_size > 14_000_000 for path in data_files(compacted))
    assert compacted.count() == 65_000


def test_layout_profile_matches_input_counts_and_file_sizes(spark, awkward_dir):
    profile = storage.layout_profile(spark, awkward_dir)
    expected_counts = connect_duckdb(awkward_dir).sql(
        """SELECT _ingest_ts::DATE AS _batch_date, count(*) AS n_rows, count(DISTINCT _batch_id) AS n_batches
        FROM bronze_hcahps GROUP BY ALL"""
    )
    assert_matches(profile.select(expected_counts.columns), expected_counts)
    sizes_by_day = defaultdict(list)
    for path in data_files(profile):
        sizes_by_day[path.parent.name.removeprefix("_batch_date=")].append(
            path.stat().st_size
        )
    actual_stats = {
        str(row._batch_date): (row.n_files, row.n_bytes, row.largest_file_bytes)
        for row in profile.collect()
    }
    assert actual_stats == {
        day: (len(sizes), sum(sizes), max(sizes)) for day, sizes in sizes_by_day.items()
    }


def test_full_refresh_preserves_unmatched_rows_and_unaffected_files_without_anti_join(
    lake, rows, plan_of
):
    table, plans = lake.table("t", "state"), []
    unmatched_rows = [
        (3, "VA", "twice"),
        (3, "VA", "twice"),
        (4, "OH", "apart"),
        (None, "VA", "no key"),
    ]
    table.overwrite(
        rows((1, "VA", "old"), (2, "TX", "old"), *unmatched_rows).coalesce(1)
    )
    unaffected_files = data_files(table.read(partitions=["OH"]))
    source_rows = [(key, "VA", "new") for key in (1, 2, 5, 6, None)]
    upsert(
        replace(table, arrange=lambda df: plans.append(plan_of(df)) or df),
        rows(*source_rows),
        ["key"],
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        rows(*unmatched_rows, *source_rows)
    )
    assert data_files(table.read(partitions=["OH"])) == unaffected_files
    assert "LeftAnti" not in plans[0]
