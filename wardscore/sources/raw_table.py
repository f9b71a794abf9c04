"""A raw table that can reference existing load history in place."""

import hashlib
import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardscore.operators.frames import normalize_column_names
from wardscore.session import limit_shuffle_task_size
from wardscore.sources import files
from wardscore.sources.table import TableMetadata, PartitionValues, Table

_PATH = "linked_path"
_SCHEMA = "linked_schema"
_REPLACED = "replaced_batches"


class RawTable(Table):
    """A table partitioned by batch that can be initialized from existing Parquet files without copying them.

    Batch IDs are never null, so the null partition represents the empty ID.
    """

    def link(self, path: str) -> None:
        """Create the table over the load history at `path`. The link is read-only and picks up rows added later."""
        history_df = self.spark.read.parquet(path)
        metadata = {
            _PATH: files.to_absolute_path(self.spark, path),
            _SCHEMA: history_df.schema.json(),
        }
        self.create(normalize_column_names(history_df).schema, notes=metadata)

    def held(self, batch_ids: Collection[str]) -> set[str]:
        """Return the subset of `batch_ids` that have rows in this table or its linked history."""
        managed_batch_ids = {
            batch_id or "" for batch_id in self.partitions()
        }.intersection(batch_ids)
        history_df = self._linked_rows(batch_ids)
        return (
            managed_batch_ids
            if history_df is None
            else managed_batch_ids | self.partitions_of(history_df)
        )

    def fingerprint(self) -> str:
        """Return a hash of the table's file names and the linked history's size, for detecting data changes."""
        linked_path = self.notes().get(_PATH)
        hash_inputs = sorted(
            self.read().inputFiles()
        ), linked_path and files.total_below(self.spark, linked_path)
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def read(self, *, partitions: PartitionValues | None = None) -> DataFrame:
        managed_df = super().read(partitions=partitions).fillna({self.partition_by: ""})
        history_df = self._linked_rows(partitions)
        return managed_df if history_df is None else managed_df.unionByName(history_df)

    def replace_partitions(
        self,
        df: DataFrame,
        values: PartitionValues,
        *,
        notes: TableMetadata | None = None
    ) -> int:
        replaced_batch_ids = sorted(
            {*self.notes().get(_REPLACED, ()), *(batch_id or "" for batch_id in values)}
        )
        return super().replace_partitions(
            df, values, notes={**(notes or {}), _REPLACED: replaced_batch_ids}
        )

    def _linked_rows(self, batch_ids: PartitionValues | None) -> DataFrame | None:
        metadata = self.notes()
        batch_col = F.col(self.partition_by)
        if _PATH not in metadata:
            return None
        limit_shuffle_task_size(
            self.spark, files.total_below(self.spark, metadata[_PATH]).n_bytes
        )
        source_df = self.spark.read.schema(
            StructType.fromJson(json.loads(metadata[_SCHEMA]))
        ).parquet(metadata[_PATH])
        df = normalize_column_names(source_df).filter(
            ~batch_col.isin(metadata.get(_REPLACED, []))
        )
        return (
            df
            if batch_ids is None
            else df.filter(batch_col.isin([value or "" for value in batch_ids]))
        )
