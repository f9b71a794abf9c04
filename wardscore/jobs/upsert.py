"""Upsert rows into stored tables. A failed merge leaves the table unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.operators.merge import require_unique, anti_join
from wardscore.scratch import staged
from wardscore.sources.table import Table


def replace_keys(
    table: Table, deletes_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
) -> None:
    """Atomically delete the rows whose key is in `deletes_df` and insert `inserts_df`.

    Only files containing deleted rows are rewritten. Both DataFrames are reused, so they should be materialized.
    """
    if not table.exists():
        table.overwrite(inserts_df)
    elif 2 * deletes_df.count() > table.read().count():
        _bulk_replace_keys(table, deletes_df, inserts_df, keys)
    else:
        affected_files = table.files_with(deletes_df, keys)
        table.replace_files(
            anti_join(table.read_files(affected_files), deletes_df, keys).unionByName(
                inserts_df
            ),
            affected_files,
        )


def _bulk_replace_keys(
    table: Table, deletes_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
) -> None:
    """Replace rows in bulk, using one key-only join to find both the affected files and the keys to retain.

    This keeps a full refresh from shuffling entire rows that are about to be deleted.
    """
    join_key = F.struct(*keys)
    delete_keys_df = (
        deletes_df.select(*keys)
        .distinct()
        .withColumn("_leaves", F.lit(True))
        .hint("merge")
    )
    joined_df = table.located(keys).join(delete_keys_df, list(keys), "left")
    with staged(
        joined_df.select(
            "_file", F.when(F.col("_leaves").isNull(), join_key).alias("_stays")
        ).distinct()
    ) as file_keys_df:
        affected_files = table.files_of(file_keys_df.filter(F.col("_stays").isNull()))
        retained_df = table.read_files(affected_files).join(
            file_keys_df.select("_stays"), join_key == F.col("_stays"), "left_semi"
        )
        table.replace_files(retained_df.unionByName(inserts_df), affected_files)


def upsert(
    table: Table, source: DataFrame, keys: Sequence[str], *, assume_unique: bool = False
) -> int:
    """Replace whole rows that match by key and insert the rest, creating the table if needed. Nothing is deleted.

    A source with duplicate keys is rejected, unless the caller skips the check with `assume_unique`.
    Returns the number of source rows.
    """
    # Partitioned writes take several passes over the data, so they always stage the source first.
    if assume_unique and not table.partition_by and not table.exists():
        return table.overwrite(source)
    with staged(source) as staged_df:
        if not assume_unique:
            require_unique(staged_df, keys)
        replace_keys(table, staged_df, staged_df, keys)
        return staged_df.count()
