"""Paths, partitioning and file layout of the tables under a lakehouse root folder."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardscore.feeds import FEEDS, Feed, FeedTables
from wardscore.operators.layout import (
    ROWS_PER_FILE,
    clustered,
    cluster_by_partition,
    evenly_sized,
)
from wardscore.scratch import scratch_folder
from wardscore.sources.raw_table import RawTable
from wardscore.sources.table import Table

SCORECARD = "gold_scorecard"
BENCHMARKS = "gold_peer_benchmarks_full"
TRENDS = "gold_readmission_trends"

# Dashboards filter on these columns within a state partition.
SERVING_SORT_COLUMNS = ("year", "hospital_id")


def get_cluster_columns(
    columns: Sequence[str], key_columns: Sequence[str] = ()
) -> list[str]:
    """Return the clustering columns: `state`, then the first facility key present, if any. Empty without `state`.

    The remaining `key_columns` are appended so that even a single facility's rows can be split across files.
    """
    if "state" not in columns:
        return []
    facility_keys = [name for name in ("provider_id", "hospital_id") if name in columns]
    return list(dict.fromkeys(["state", *facility_keys[:1], *key_columns]))


def serving_order(columns: Sequence[str]) -> list[str]:
    """Return the serving sort columns that are present in `columns`."""
    return [name for name in SERVING_SORT_COLUMNS if name in columns]


@dataclass(frozen=True)
class Lakehouse:
    """The raw (bronze), curated (silver) and serving (gold) tables, with their logs and models.

    Each state partition of a curated or serving table is written in files of about `rows_per_file` rows.
    A merge rewrites whole files, so fewer rows per file make small merges cheaper.
    """

    spark: SparkSession
    root: str
    rows_per_file: int = ROWS_PER_FILE

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse in the session's shared scratch space."""
        return cls(spark, scratch_folder(spark, "lakehouse"))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        """Return the table at a path relative to the root."""
        return Table(self.spark, self.folder(name), partition_by, arrange)

    def raw(self, feed: Feed) -> RawTable:
        """Return the append-only load history, partitioned by batch so each can be read or replayed on its own."""
        return RawTable(
            self.spark, self.folder(f"bronze/{feed.raw_table}"), "_batch_id"
        )

    def curated(self, feed: Feed) -> Table:
        """Return the curated table: one typed row per key, partitioned by state and clustered by hospital."""
        return self._by_state(
            f"silver/{feed.curated_table}",
            lambda columns: get_cluster_columns(columns, feed.keys),
        )

    def incremental(self, feed: Feed) -> Table:
        """Return the merge-on-read table for frequent upserts: writers append, readers take the latest row per key."""

        def sort_by_keys(df: DataFrame) -> DataFrame:
            return df.sortWithinPartitions(*feed.keys)

        return self.table(
            f"silver/{feed.curated_table}_incremental", arrange=sort_by_keys
        )

    def serving(self, name: str) -> Table:
        """Return a serving table, partitioned by state and written in compact files clustered by year and hospital."""
        return self._by_state(f"gold/{name}", serving_order)

    def features(self) -> Table:
        """Return the feature table: point-in-time snapshots of scorecard metrics, partitioned by date."""
        cluster_rows = partial(clustered, columns=["as_of_date", "hospital_id"])
        return self.table("gold/scorecard_features", "as_of_date", cluster_rows)

    def tile(self, name: str) -> Table:
        """Return the table that backs a dashboard tile."""
        return self.table(f"dashboard/{name}")

    def rejects(self, feed: Feed) -> Table:
        """Return the quarantine table of raw rows rejected during curation, with the rejection reason."""
        return self.table(f"quarantine/{feed.name}_rejects", arrange=evenly_sized)

    def orphans(self, feed: Feed) -> Table:
        """Return the quarantine table of measure rows removed from the curated table for an unknown hospital."""
        return self.table(f"quarantine/{feed.name}_orphans", arrange=evenly_sized)

    def load_log(self) -> Table:
        """Return the audit table that records the outcome of each load attempt per delivery."""
        return self.table("audit/load_log", arrange=evenly_sized)

    def check_log(self) -> Table:
        """Return the data quality log, with one row per run, table and check."""
        return self.table("audit/dq_run_log", "batch_id")

    def earlier_check_log(self) -> Table:
        """Return the table of historical check results, logged elsewhere before this lakehouse existed."""
        return self.table("audit/dq_run_log_earlier")

    def check_reports(self) -> Table:
        """Return the report table: the log rows of each full data quality run, with samples of failing hospitals."""
        return self.table("audit/dq_run_reports", "batch_id", evenly_sized)

    def failed_rows(self) -> Table:
        """Return the table of rows that failed each check in each run."""
        return self.table("audit/dq_failed_rows", "batch_id")

    def raw_tables(self, feeds: Iterable[Feed] = FEEDS) -> FeedTables:
        return {feed: self.raw(feed).read() for feed in feeds}

    def curated_tables(self, feeds: Iterable[Feed] = FEEDS) -> FeedTables:
        return {feed: self.curated(feed).read() for feed in feeds}

    def _by_state(
        self, name: str, get_sort_columns: Callable[[Sequence[str]], Sequence[str]]
    ) -> Table:
        def cluster_rows(df: DataFrame) -> DataFrame:
            return cluster_by_partition(
                df, "state", get_sort_columns(df.columns), self.rows_per_file
            )

        return self.table(name, "state", cluster_rows)
