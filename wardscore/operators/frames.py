"""General DataFrame helpers for unions, schema alignment, joins, sampling and collection."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.errors import SchemaMismatchError, TooManyRowsError
from wardscore.functions.text import normalize_column_name

MAX_COLLECTED_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with `union_all`, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in `schema`, in order, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (F.col(name) if name in existing_cols else F.lit(None))
            .cast(schema[name])
            .alias(name)
            for name in schema
        ]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize raw CSV headers, raising `SchemaMismatchError` if the resulting names collide."""
    names = [normalize_column_name(header) for header in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaMismatchError(
            f"several columns would be named {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys` with null-safe equality, so nulls match as they do in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def sample_rows(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Sample about `sample_size` of `total_rows` rows to estimate boundaries. Partitions contribute proportionally."""
    return df.sample(min(1.0, sample_size / max(total_rows, 1)), seed=0)


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect job control data to the driver. Raise `TooManyRowsError` above `max_rows` instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(
            f"there are more than {max_rows:,} {description}; split the work into smaller runs"
        )
    return rows


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job report, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
