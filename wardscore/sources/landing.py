"""Read and write the landing folder, which stores downloads as their original CSV files.

Files are named `file_id=<id>` because publishers reuse file names, and each has one newline appended.
All other file metadata stays in the downloads table and is joined back on read.

Spark's writer needs a partition folder per file to control its path, and listing takes one task per
folder. On a mounted file system, tasks therefore write the files directly. Other file systems may only
be reachable through the Hadoop client, so there the folders are grouped into shards, each listed as a unit.

    file_id=7.txt
    shard=12/file_id=7/part-00000.txt
"""

from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.errors import MissingTableError
from wardscore.functions.times import timestamp_literal
from wardscore.operators.merge import anti_join
from wardscore.sources import files
from wardscore.sources.csv_files import in_pieces, read_lines, read_pieces

SHARDS = 64

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _file_id() -> Column:
    name = F.substring_index(
        F.substring_index("_metadata.file_path", "/file_id=", -1), "/", 1
    )
    return F.substring_index(name, ".", 1).try_cast("bigint").alias("file_id")


def _write_named_files(downloads_df: DataFrame, folder: str) -> None:
    """Write each download to a hidden temporary file and rename it, so tasks are safe to interrupt or retry."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, parts in groupby(rows, itemgetter("file_id")):
            temp_path = Path(folder, f".{uuid4().hex}")
            with temp_path.open("xb") as file:
                file.writelines(part["content"] + b"\n" for part in parts)
            temp_path.replace(Path(folder, f"file_id={file_id}.txt"))
        yield from ()

    contents_df = downloads_df.select(
        "file_id", F.col("csv_text").cast("binary").alias("content")
    )
    partitioned_df = contents_df.repartition("file_id").sortWithinPartitions("file_id")
    partitioned_df.mapInArrow(write_partition, "file_id bigint").write.save(
        format="noop", mode="append"
    )


def _write_sharded_folders(downloads_df: DataFrame, folder: str) -> None:
    sharded_df = downloads_df.withColumn(
        "shard", F.pmod(F.xxhash64("file_id"), F.lit(SHARDS))
    )
    sharded_df.repartition("shard").write.partitionBy("shard", "file_id").mode(
        "append"
    ).text(folder)


def land(downloads_df: DataFrame, folder: str) -> None:
    """Write each successful download that is not already in `folder`. Readers never see a partial file."""
    spark = downloads_df.sparkSession
    files.ensure_folder(spark, folder)
    landed_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        _file_id()
    )
    new_downloads_df = anti_join(
        downloads_df.select("file_id", "csv_text").dropna(), landed_df, ["file_id"]
    )
    scheme, _, path = files.to_absolute_path(spark, folder).partition(":")
    if scheme == "file":
        _write_named_files(new_downloads_df, path)
    else:
        _write_sharded_folders(new_downloads_df, folder)


def _join_download_metadata(
    chunks_df: DataFrame, downloads_df: DataFrame, how: str
) -> DataFrame:
    """Join file chunks to their download metadata. Unmatched rows fail the job instead of being skipped."""

    def require_not_null(column_name: str, error_template: str) -> Column:
        return F.coalesce(
            column_name, F.raise_error(F.format_string(error_template, "file_id"))
        )

    original_text = F.left(
        "csv_text", F.length("csv_text") - F.col("is_last").cast("int")
    )
    landed_df = chunks_df.select("file", original_text).toDF("file_id", "csv_text")
    return landed_df.join(downloads_df.drop("csv_text"), "file_id", how).withColumns(
        {
            "batch_id": require_not_null(
                "batch_id", "landed file %s is not in the downloads table"
            ),
            "csv_text": require_not_null(
                "csv_text", "download %s is missing from the landing folder"
            ),
        }
    )


def read_landed_downloads(downloads_df: DataFrame, folder: str) -> DataFrame:
    """Read the successful downloads, one row per file chunk. `folder` must contain exactly those files."""
    chunks_df = read_pieces(downloads_df.sparkSession, folder, _file_id())
    return _join_download_metadata(
        chunks_df, downloads_df.dropna(subset="csv_text"), "full"
    )


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits all lines of a file once, when it appears in `folder`.

    Spark lists a micro-batch's files with one task each, up to a session-level limit, which is lowered here.
    """
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        min(int(spark.conf.get(_LISTING_PARALLELISM_KEY)), SHARDS),
    )
    return read_lines(spark.readStream, folder, _file_id())


def get_micro_batch_downloads(
    downloads_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return the downloads in a micro-batch of `stream_landed_files`, one row per file chunk."""
    return _join_download_metadata(in_pieces(lines_df), downloads_df, "left")


def read_csv_downloads(
    spark: SparkSession, folder: str, batch_id: str, landed_at: datetime
) -> DataFrame:
    """Read the files `<folder>/<feed>/*.csv` as a single-batch downloads table.

    Each chunk becomes a separate download with the same file name, so large files load in parallel.
    """
    if not files.exists(spark, folder):
        raise MissingTableError(f"there is no download folder {folder}")
    return in_pieces(
        read_lines(spark.read, folder, F.col("_metadata.file_path"), "*.csv")
    ).select(
        F.xxhash64("file", "piece").alias("file_id"),
        F.element_at(F.split("file", "/"), -2).alias("feed"),
        F.lit(batch_id).alias("batch_id"),
        F.col("file").alias("file_name"),
        timestamp_literal(landed_at).alias("landed_ts"),
        "csv_text",
    )
