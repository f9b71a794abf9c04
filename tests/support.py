"""Helpers for building small inputs and for comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.feeds import FEEDS, Feed
from wardscore.operators.frames import from_rows
from wardscore.sources import inputs
from wardscore.sources.table import Table

INPUT_SCHEMAS = {
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    "feed_files": inputs.DOWNLOADS_SCHEMA,
    "hospital_beds": inputs.BED_REPORTS_SCHEMA,
    "measure_vocabulary": inputs.VOCABULARY_SCHEMA,
    "dq_run_log": inputs.CHECK_LOG_SCHEMA,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_raw_row(
    facility_id: str | None,
    ingest_ts: str = "2024-06-01",
    batch: str | None = None,
    **values: object,
) -> dict:
    """Build a raw row for any feed. The batch ID and file name derive from the ingest date unless `batch` is given."""
    batch = batch or f"{datetime.fromisoformat(ingest_ts):%Y%m%d}T000000-000000"
    audit_values = {
        "_ingest_ts": datetime.fromisoformat(ingest_ts),
        "_source_file": f"{batch}.csv",
        "_batch_id": batch,
    }
    return {"facility_id": facility_id, **audit_values, **values}


def make_download_row(
    file_id: int,
    feed: str,
    batch_id: str,
    csv_text: str | None,
    file_name: str = "part.csv",
) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "batch_id": batch_id,
        "file_name": file_name,
        "landed_ts": datetime(2024, 8, 1),
        "csv_text": csv_text,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    columns = StructType.fromDDL(schema).names
    return from_rows(
        spark, [[row.get(column) for column in columns] for row in rows], schema
    )


def make_raw_df(spark: SparkSession, feed: Feed, *rows: Mapping) -> DataFrame:
    return make_df(spark, feed.raw_schema, rows)


def write_inputs(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def data_files(df: DataFrame) -> list[Path]:
    """Return the sorted local paths of a DataFrame's input files."""
    return sorted({Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()})


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with copies of the input tables."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [f"{data_dir}/{name}.parquet"],
        )
    return connection


def _sort_key(row: Sequence) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_plain_parquet(table: Table) -> None:
    """Assert that a plain Parquet read of the table's directory returns exactly the table's rows."""
    assert collect_sorted_rows(
        table.spark.read.parquet(table.path), *table.schema().names
    ) == collect_sorted_rows(table.read())


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_matches(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation, *, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing doubles with a small tolerance."""
    expected_types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    actual_rows, expected_rows = list(map(tuple, actual.collect())), expected.fetchall()
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=_sort_key), sorted(
            expected_rows, key=_sort_key
        )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_values_equal, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
