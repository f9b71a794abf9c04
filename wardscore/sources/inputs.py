"""Readers for the input folder, which contains one `<name>.parquet` file or folder per table."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardscore.errors import MissingTableError
from wardscore.feeds import FEEDS, Feed, FeedTables
from wardscore.operators.frames import normalize_column_names
from wardscore.session import (
    limit_scan_task_size,
    limit_shuffle_task_size,
    enable_skew_join_optimization,
)
from wardscore.sources import files

DOWNLOADS_SCHEMA = "file_id bigint, feed string, batch_id string, file_name string, landed_ts timestamp_ntz, csv_text string"
BED_REPORTS_SCHEMA = (
    "report_id bigint, facility_id string, report_date date, bed_count int"
)
VOCABULARY_SCHEMA = "spelling string, canonical_name string, topic string"
QUESTIONS_SCHEMA = "question_id bigint, question string"
CHECK_LOG_SCHEMA = (
    "batch_id string, run_ts timestamp_ntz, table_name string, check_name string, severity string, "
    "result string, rows_failed bigint, detail string"
)


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the input tables. Fails fast with `MissingTableError` if a table is missing."""

    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read the feed's load history: source columns as strings, plus the audit columns."""
        return self._read(feed.raw_table, feed.raw_schema)

    def raw_tables(self, feeds: Iterable[Feed] = FEEDS) -> FeedTables:
        return {feed: self.raw(feed) for feed in feeds}

    def raw_as_stored(self, feed: Feed) -> DataFrame:
        """Read the load history with an inferred schema, normalizing CSV headers into column names."""
        path = self.path(feed.raw_table)
        self._bound_tasks(path)
        return normalize_column_names(self.spark.read.parquet(path))

    def downloads(self) -> DataFrame:
        """Read the CSV files awaiting ingestion, one per row. `csv_text` is null if the download failed."""
        return self._read("feed_files", DOWNLOADS_SCHEMA)

    def bed_reports(self) -> DataFrame:
        """Read the reported bed counts. A facility can have any number of reports, including implausible ones."""
        return self._read("hospital_beds", BED_REPORTS_SCHEMA)

    def vocabulary(self) -> DataFrame:
        """Read the mapping from trimmed, lowercase spellings to canonical measure names."""
        return self._read("measure_vocabulary", VOCABULARY_SCHEMA)

    def check_log(self) -> DataFrame:
        """Read the results of previous data quality runs."""
        return self._read("dq_run_log", CHECK_LOG_SCHEMA)

    def questions(self) -> DataFrame | None:
        """Read the profile search questions, or return None if the table does not exist."""
        return (
            self._read("profile_questions", QUESTIONS_SCHEMA)
            if self._has("profile_questions")
            else None
        )

    def path(self, name: str) -> str:
        """Return the path of a table. Raises `MissingTableError` if it does not exist."""
        path = f"{self.folder}/{name}.parquet"
        if not self._has(name):
            raise MissingTableError(
                f"the input table {name} is missing: there is no {path}"
            )
        return path

    def _has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def _bound_tasks(self, path: str) -> None:
        limit_scan_task_size(self.spark)
        limit_shuffle_task_size(self.spark, files.total_below(self.spark, path).n_bytes)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self.path(name)
        enable_skew_join_optimization(self.spark)
        self._bound_tasks(path)
        return self.spark.read.schema(schema).parquet(path)
