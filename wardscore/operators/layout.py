"""Repartitioning and sorting before a write to enable data skipping with Parquet statistics."""

import json
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardscore.operators.frames import collect_bounded, sample_rows

# A Z-order key bins each column into 2**10 quantile buckets, with boundaries from about this many sampled rows.
Z_ORDER_BITS = 10
Z_ORDER_SAMPLE_ROWS = 8192

# A single task sorts all rows of a file, at roughly 250 bytes per row.
ROWS_PER_FILE = 1_000_000

ROWS_PER_TASK = 250_000
SAMPLE_ROWS_PER_FILE = 200


def evenly_sized(df: DataFrame) -> DataFrame:
    """Rebalance rows into evenly sized, unsorted files whose count scales with the data."""
    return df.hint("rebalance")


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `columns` so file ranges are disjoint. A skewed leading value can span files."""
    if not columns:
        return evenly_sized(df)
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def cluster_by_partition(
    df: DataFrame, partition_col: str, order_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Apply `repartition_into_files`, targeting `rows_per_file` rows per file. Eagerly counts rows per partition.

    Small partitions share a task only if their combined row count stays within `rows_per_file`.
    """
    sizes = count_rows_per_partition(df, partition_col)
    files_per_task = max(1, rows_per_file // max(sizes.values(), default=1))
    return repartition_into_files(
        df,
        partition_col,
        order_by,
        compute_file_counts(sizes, rows_per_file),
        files_per_task,
    )


def count_rows_per_partition(
    df: DataFrame, partition_col: str | None
) -> dict[str, int]:
    """Return the row count of each partition. The null partition is keyed by the empty string."""
    return dict(
        collect_bounded(
            df.groupBy(_partition_name(partition_col)).count(), "partitions"
        )
    )


def compute_file_counts(sizes: Mapping[str, int], rows_per_file: int) -> dict[str, int]:
    """Return the number of files each partition needs, given `sizes` from `count_rows_per_partition`."""
    return {value: math.ceil(n_rows / rows_per_file) for value, n_rows in sizes.items()}


def repartition_into_files(
    df: DataFrame,
    partition_col: str | None,
    order_by: Sequence[Column | str],
    file_counts: Mapping[str | None, int],
    files_per_task: int = 1,
) -> DataFrame:
    """Repartition so each `partition_col` value is written as its `file_counts` sorted files with disjoint ranges.

    Boundaries are sampled per partition. Files are assigned to tasks round-robin, so no task gets two files
    of the same partition. Each file of a large partition adds a task, while small partitions share tasks.
    No task gets more than `files_per_task` files, because it sorts all of them together.
    """
    keys = [
        (F.col(key) if isinstance(key, str) else key).alias(f"key_{index}")
        for index, key in enumerate(order_by)
    ]
    sort_key = F.struct(_partition_name(partition_col).alias("partition"), *keys)
    keyed = df.withColumn("_place", sort_key)
    split_counts = {
        value or "": count for value, count in file_counts.items() if count > 1
    }
    bounds = F.from_json(
        F.lit(_compute_file_boundaries(keyed.select("_place"), split_counts)),
        ArrayType(keyed.schema["_place"].dataType),
    )
    file_index = _bucket_index(
        F.col("_place"), bounds, sum(split_counts.values()).bit_length() or 1
    )

    parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = math.ceil(sum(file_counts.values()) / files_per_task)
    n_tasks = max(
        1,
        min_tasks,
        sum(split_counts.values())
        + min(len(file_counts) - len(split_counts), parallelism),
    )
    partition_names = F.from_json(
        F.lit(json.dumps(sorted(value or "" for value in file_counts))), "array<string>"
    )
    task_id = (
        F.array_position(partition_names, F.col("_place.partition")).cast("int")
        + file_index
    )
    # `_place` duplicates the sort keys, so drop it before the shuffle and sort.
    shuffled = (
        keyed.withColumn("_task", task_id)
        .drop("_place")
        .repartitionById(n_tasks, F.col("_task"))
        .drop("_task")
    )
    return _sort_within_partitions(
        shuffled, [partition_col, *order_by] if partition_col else order_by
    )


def _sort_within_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort within partitions, projecting computed keys first to avoid re-evaluating them in every comparison."""
    if not order_by:
        return df
    keys = {
        key if isinstance(key, str) else f"_key_{index}": key
        for index, key in enumerate(order_by)
    }
    computed_keys = {
        name: key for name, key in keys.items() if not isinstance(key, str)
    }
    return (
        df.withColumns(computed_keys).sortWithinPartitions(*keys).drop(*computed_keys)
    )


def _partition_name(partition_col: str | None) -> Column:
    return (
        F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
        if partition_col
        else F.lit("")
    )


def _compute_file_boundaries(
    sort_keys: DataFrame, file_counts: Mapping[str, int]
) -> str:
    """Return the `_place` upper bound of every file except each partition's last, as a sorted JSON array."""
    if not file_counts:
        return "[]"
    partition = F.col("_place.partition")

    def lookup_by_partition(mapping: Mapping[str, int]) -> Column:
        return F.from_json(F.lit(json.dumps(mapping)), "map<string, bigint>")[partition]

    sizes = (
        sort_keys.filter(partition.isin(list(file_counts)))
        .groupBy(partition)
        .count()
        .collect()
    )
    strides = {
        value: max(1, n_rows // (SAMPLE_ROWS_PER_FILE * file_counts[value]))
        for value, n_rows in sizes
    }
    sample = sort_keys.filter(
        F.pmod(F.xxhash64("_place"), lookup_by_partition(strides)) == 0
    )
    cumulative_fraction = F.cume_dist().over(
        Window.partitionBy(partition).orderBy("_place")
    )
    bucketed = sample.withColumn(
        "file", F.ceil(cumulative_fraction * lookup_by_partition(file_counts))
    )
    without_last_file = bucketed.filter(
        F.col("file") < lookup_by_partition(file_counts)
    )
    upper_bounds = without_last_file.groupBy(partition, "file").agg(
        F.max("_place").alias("last")
    )
    return upper_bounds.agg(F.to_json(F.sort_array(F.collect_list("last")))).first()[0]


def separated_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition so each file holds a single value of a non-null column, as if each were appended separately.

    Values are collected to the driver, so cardinality must be low, as with batch IDs. Each value gets its own tasks.
    """
    sizes = dict(collect_bounded(df.groupBy(column).count(), f"values of {column}"))
    if not sizes:
        return df
    n_splits = math.ceil(max(sizes.values()) / ROWS_PER_TASK)
    task_offset = (
        F.array_position(F.lit(list(sizes)), F.col(column)).cast("int") - 1
    ) * n_splits
    return df.repartitionById(
        len(sizes) * n_splits,
        task_offset + F.pmod(F.hash(*df.columns), F.lit(n_splits)),
    )


def z_order_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a Z-order sort key that colocates rows with similar values in all `columns`.

    Each column is mapped to its quantile bucket, so data types and skew do not matter, and the
    bucket bits are interleaved. This eagerly scans `df` to collect a bounded sample.
    """
    bits = min(Z_ORDER_BITS, 63 // len(columns))
    sample = sample_rows(df.select(*columns), Z_ORDER_SAMPLE_ROWS, df.count()).collect()
    buckets = []
    for name in columns:
        values = sorted(row[name] for row in sample if row[name] is not None)
        bounds = (
            [values[len(values) * step // 2**bits] for step in range(2**bits - 1)]
            if values
            else []
        )
        string_bounds = F.from_json(
            F.lit(json.dumps([str(bound) for bound in bounds])), "array<string>"
        )
        buckets.append(
            _bucket_index(
                F.col(name),
                string_bounds.cast(ArrayType(df.schema[name].dataType)),
                bits,
            )
        )
    return interleave_bits(buckets, bits)


def _bucket_index(value: Column, bounds: Column, bits: int) -> Column:
    """Count the sorted `bounds` below `value` by binary search; 0 for null. Requires fewer than 2**bits bounds."""
    steps = F.lit([1 << bit for bit in reversed(range(bits))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def interleave_bits(values: Sequence[Column], bits: int) -> Column:
    """Interleave the lowest `bits` bits of each value into one long, with the first value most significant."""

    def spread_bits(value: Column) -> Column:
        shifted_bits = [
            F.shiftleft(value.bitwiseAND(1 << bit), bit * (len(values) - 1))
            for bit in range(bits)
        ]
        return reduce(lambda left, right: left.bitwiseOR(right), shifted_bits)

    longs = F.array(*values).cast("array<long>")
    return F.aggregate(
        longs, F.lit(0).cast("long"), lambda acc, value: acc * 2 + spread_bits(value)
    )
