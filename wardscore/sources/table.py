"""Tables stored as plain Parquet folders that contain only the current rows.

Overwriting a Parquet folder loses its data if the job fails, and always if the job also reads from it.
Spark therefore writes to a staging folder next to the table, and the completed files are swapped in by
renaming. An interrupted swap is completed on the next access to the table. Replaced files are not deleted.

    gold/scorecard/state=VA/part-00000.parquet
    gold/scorecard/_table.json                      schema and job metadata
    gold/_swaps/scorecard/retired-<time>/old/       replaced files, for a retention policy to expire

A table supports one writer at a time. A read that overlaps a swap may fail and must be retried.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardscore.errors import MissingTableError, SchemaMismatchError
from wardscore.operators.frames import collect_bounded
from wardscore.operators.merge import semi_join
from wardscore.session import (
    SPLITTABLE_PARQUET,
    limit_scan_task_size,
    limit_shuffle_task_size,
)
from wardscore.sources import files

TableMetadata = Mapping[str, str | int | list[str]]
PartitionValues = Collection[str | None]

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Parquet files alone do not record the partition column's type or the schema of an empty table.
_METADATA_FILE = "_table.json"
_WHOLE_TABLE = ""

# Striped locks prevent one thread from listing a table while another swaps its files.
_LOCKS = tuple(RLock() for _ in range(64))


def _parse_partition_value(folder: str) -> str | None:
    """Parse the partition value from a folder name. An unpartitioned table is treated as one null partition."""
    value = folder.partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


@dataclass(frozen=True)
class Table:
    """A Parquet table. `arrange` sets the data layout before each write. Partition values are passed as strings."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        with self._lock:
            self._finish_swap()
            return files.exists(self.spark, f"{self.path}/{_METADATA_FILE}")

    def schema(self) -> StructType:
        """Return the table schema. Raises `MissingTableError` if the table does not exist."""
        return StructType.fromJson(self._description()["schema"])

    def notes(self) -> TableMetadata:
        """Return the metadata that writers committed with their rows, or an empty dict if the table is missing."""
        return self._description()["notes"] if self.exists() else {}

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions without reading any data."""
        return set(map(_parse_partition_value, self._folders()))

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Collect the distinct partition values in `df` to the driver."""
        values_df = df.select(F.col(self.partition_by).cast("string")).distinct()
        return {value for (value,) in collect_bounded(values_df, "partitions")}

    def usage(self) -> dict[str | None, files.StorageUsage]:
        """Return the storage usage of each partition, based on a listing of its folder."""
        get_usage = files.total_below if self.partition_by else files.usage
        return {
            _parse_partition_value(name): get_usage(self.spark, f"{self.path}/{name}")
            for name in self._folders()
        }

    def located(self, keys: Sequence[str]) -> DataFrame:
        """Return each row's key columns and `_file`, the path of its data file relative to the table."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )
        return self.read().select(*keys, relative_path.alias("_file"))

    def files_of(self, locations_df: DataFrame) -> list[str]:
        """Return the sorted, distinct file paths of rows produced by `located`."""
        file_rows = collect_bounded(
            locations_df.select("_file").distinct(), "files to rewrite"
        )
        return sorted(unquote(name) for (name,) in file_rows)

    def files_with(self, keys_df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Return the table-relative paths of files containing any key in `keys_df`. Only key columns are read."""
        return self.files_of(semi_join(self.located(keys), keys_df, keys))

    def read(self, *, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the current rows. The DataFrame stays valid until a write replaces any of its files."""
        with self._lock:
            return self.read_files(
                [_WHOLE_TABLE] if partitions is None else self._folders(partitions)
            )

    def read_files(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the files or folders at the given table-relative paths."""
        limit_scan_task_size(self.spark)
        schema = self.schema()
        paths = [f"{self.path}/{path}" for path in relative_paths]
        limit_shuffle_task_size(
            self.spark,
            sum(files.total_below(self.spark, path).n_bytes for path in paths),
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def create(self, schema: StructType, *, notes: TableMetadata | None = None) -> None:
        """Create an empty table with the given schema, replacing any existing rows."""
        with files.temporary_folder(self.spark, self._swaps) as staging_dir:
            self._swap_in(staging_dir, schema, [_WHOLE_TABLE], notes)

    def overwrite(self, df: DataFrame, *, notes: TableMetadata | None = None) -> int:
        """Replace the table's data and schema. Like all write methods, returns the number of rows written."""
        return self._write(df, [_WHOLE_TABLE], notes)

    def append(self, df: DataFrame, *, notes: TableMetadata | None = None) -> int:
        """Append `df`, creating the table if it does not exist."""
        return self.replace_files(df, [], notes=notes)

    def replace_partitions(
        self,
        df: DataFrame,
        values: PartitionValues,
        *,
        notes: TableMetadata | None = None,
    ) -> int:
        """Drop the given partitions and append `df`. Existing files in other partitions are unchanged."""
        return self.replace_files(
            df, self._folders(values) if self.exists() else [], notes=notes
        )

    def replace_files(
        self,
        df: DataFrame,
        relative_paths: Sequence[str],
        *,
        notes: TableMetadata | None = None,
    ) -> int:
        """Drop the given files and append `df`. Dropping all files in a partition also drops its folder."""
        paths_to_drop = set(relative_paths)
        for folder in {
            path.partition("/")[0] for path in relative_paths if "/" in path
        }:
            partition_files = {
                f"{folder}/{name}"
                for name in files.list_names(self.spark, f"{self.path}/{folder}")
            }
            if partition_files <= paths_to_drop:
                paths_to_drop ^= {folder, *partition_files}
        return self._write(
            self._in_stored_shape(df) if self.exists() else df,
            sorted(paths_to_drop),
            notes,
        )

    @property
    def _lock(self) -> RLock:
        return _LOCKS[hash(self.path) % len(_LOCKS)]

    @property
    def _swaps(self) -> str:
        parent, slash, name = self.path.rpartition("/")
        return f"{parent}{slash}_swaps/{name}"

    def _description(self) -> dict:
        with self._lock:
            self._require()
            return json.loads(
                files.read_text(self.spark, f"{self.path}/{_METADATA_FILE}")
            )

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(
                f"no table at {self.path}; run the job that builds it first"
            )

    def _folders(self, values: PartitionValues | None = None) -> list[str]:
        """List the given partitions' folders (default: all). Spark writes empty strings to the null partition."""
        with self._lock:
            self._require()
            names = files.list_names(self.spark, self.path)
        folders = (
            [name for name in names if "=" in name]
            if self.partition_by
            else [_WHOLE_TABLE]
        )
        target_values = None if values is None else {value or None for value in values}
        return [
            name
            for name in folders
            if target_values is None or _parse_partition_value(name) in target_values
        ]

    def _in_stored_shape(self, df: DataFrame) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema()
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_dtypes)

    def _write(
        self, df: DataFrame, old_paths: Sequence[str], notes: TableMetadata | None
    ) -> int:
        observation = Observation()
        writer = (
            (self.arrange(df) if self.arrange else df)
            .observe(observation, F.count("*").alias("rows"))
            .write
        )
        writer = writer.options(**_NO_SUCCESS_MARKER, **SPLITTABLE_PARQUET)
        with files.temporary_folder(self.spark, self._swaps) as staging_dir:
            writer.parquet(f"{staging_dir}/new", partitionBy=self.partition_by)
            self._swap_in(staging_dir, df.schema, old_paths, notes)
        return observation.get["rows"]

    def _swap_in(
        self,
        staging_dir: str,
        schema: StructType,
        old_paths: Sequence[str],
        notes: TableMetadata | None,
    ) -> None:
        """Commit a staged write with a single rename: to the table path for a new table, otherwise to 'pending'."""
        with self._lock:
            metadata = {
                "schema": schema.jsonValue(),
                "notes": {**self.notes(), **(notes or {})},
            }
            files.write_text(
                self.spark, f"{staging_dir}/new/{_METADATA_FILE}", json.dumps(metadata)
            )
            if files.exists(self.spark, self.path):
                files.write_text(
                    self.spark,
                    f"{staging_dir}/to_retire.json",
                    json.dumps([*old_paths, _METADATA_FILE]),
                )
                files.move(self.spark, staging_dir, f"{self._swaps}/pending")
                self._finish_swap()
            else:
                files.move(self.spark, f"{staging_dir}/new", self.path)

    def _finish_swap(self) -> None:
        """Complete a pending swap: archive the replaced files, then move in the new ones. Each step is idempotent."""
        pending_dir = f"{self._swaps}/pending"
        if not files.exists(self.spark, pending_dir):
            return
        if files.exists(self.spark, f"{pending_dir}/to_retire.json"):
            for name in json.loads(
                files.read_text(self.spark, f"{pending_dir}/to_retire.json")
            ):
                if files.exists(self.spark, f"{self.path}/{name}"):
                    files.move(
                        self.spark, f"{self.path}/{name}", f"{pending_dir}/old/{name}"
                    )
            files.move(
                self.spark,
                f"{pending_dir}/to_retire.json",
                f"{pending_dir}/retired.json",
            )
        if files.exists(self.spark, f"{pending_dir}/new"):
            files.merge_folder(self.spark, f"{pending_dir}/new", self.path)
        archive_suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        files.move(self.spark, pending_dir, f"{self._swaps}/retired-{archive_suffix}")
