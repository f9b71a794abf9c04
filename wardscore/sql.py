"""Query lakehouse tables by name with Spark SQL."""

from collections.abc import Mapping
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wardscore.errors import MissingTableError
from wardscore.feeds import FEEDS
from wardscore.operators.frames import union_all
from wardscore.sources.lakehouse import BENCHMARKS, SCORECARD, TRENDS, Lakehouse
from wardscore.sources.table import Table

SCORECARD_VIEW = "gold_hospital_scorecard"
CHECK_LOG_VIEW = "dq_run_summary"

# Temp views are shared within a session, so other threads must not replace them while a statement is resolved.
_VIEW_REGISTRATION_LOCK = Lock()


def get_tables_by_view(lake: Lakehouse) -> dict[str, list[Table]]:
    """Map each SQL view name to its underlying tables."""
    return {
        **{feed.curated_table: [lake.curated(feed)] for feed in FEEDS},
        SCORECARD_VIEW: [lake.serving(SCORECARD)],
        "gold_peer_benchmarks": [lake.serving(BENCHMARKS)],
        "gold_readmission_trends": [lake.serving(TRENDS)],
        CHECK_LOG_VIEW: [lake.earlier_check_log(), lake.check_log()],
    }


def run_sql(
    lake: Lakehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Refresh the views from `get_tables_by_view` and run a query, binding `parameters` to markers like `:state`.

    Only the lakehouse root is required. Raises `MissingTableError` if the query references a missing table.
    """
    with _VIEW_REGISTRATION_LOCK:
        for view_name, tables in get_tables_by_view(lake).items():
            if table_dfs := [table.read() for table in tables if table.exists()]:
                union_all(table_dfs).createOrReplaceTempView(view_name)
            else:
                lake.spark.catalog.dropTempView(view_name)
        try:
            return lake.spark.sql(statement, dict(parameters or {}))
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            missing_table = error.getMessageParameters()["relationName"]
            raise MissingTableError(
                f"{lake.root} has no table {missing_table}"
            ) from error
