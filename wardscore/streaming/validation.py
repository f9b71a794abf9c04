"""Validate streaming readmission rows and route them to the accepted or quarantine table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardscore.feeds import HOSPITAL_ID, READMISSIONS
from wardscore.operators.frames import union_all
from wardscore.plans import silver
from wardscore.session import run_concurrently
from wardscore.sources.lakehouse import Lakehouse
from wardscore.sources.table import Table
from wardscore.streaming.runner import append_once, start

STREAM_NAME = "readmission_validation"
QUARANTINED_OUTCOMES = ("bad_key", "orphan")


def accepted_table(lake: Lakehouse) -> Table:
    """Return the table of accepted rows, typed and enriched with the hospital's state."""
    return lake.table("silver/readmissions_accepted")


def quarantine_table(lake: Lakehouse) -> Table:
    """Return the table of quarantined rows, with their raw values and validation outcome."""
    return lake.table("quarantine/readmissions_refused")


def with_validation_outcome(raw_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add `hospital_id`, `state` and the first matching validation `outcome` to raw readmission rows."""
    outcome = (
        F.when(~silver.has_key(READMISSIONS), "bad_key")
        .when(F.col("state").isNull(), "orphan")
        .when(
            READMISSIONS.field("predicted_readmission_rate").value().isNull(), "no_rate"
        )
        .otherwise("ok")
    )
    keyed_df = raw_df.withColumn("hospital_id", HOSPITAL_ID.value())
    enriched_df = keyed_df.join(
        dimension.select("hospital_id", "state"), "hospital_id", "left"
    )
    return enriched_df.withColumn("outcome", outcome)


def start_validation_stream(
    lake: Lakehouse,
    raw_df: DataFrame,
    dimension: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each row exactly once to either the accepted or the quarantine table."""

    def route_batch(batch_df: DataFrame, batch_no: int) -> None:
        validated_df = with_validation_outcome(batch_df, dimension)
        is_rejected = F.col("outcome").isin(*QUARANTINED_OUTCOMES)
        accepted_df = silver.clean_and_cast(
            READMISSIONS, validated_df.filter(~is_rejected), keep=["state", "outcome"]
        )
        append_tasks = [
            partial(
                append_once, accepted_table(lake), accepted_df, STREAM_NAME, batch_no
            ),
            partial(
                append_once,
                quarantine_table(lake),
                validated_df.filter(is_rejected),
                STREAM_NAME,
                batch_no,
            ),
        ]
        run_concurrently(batch_df.sparkSession, append_tasks)

    return start(lake, STREAM_NAME, raw_df, route_batch, interval)


def count_outcomes(lake: Lakehouse) -> DataFrame:
    """Count rows and distinct hospitals per batch and outcome across the accepted and quarantine tables."""
    tables = (accepted_table(lake), quarantine_table(lake))
    outcomes_df = union_all(
        table.read().select("_batch_id", "outcome", "hospital_id") for table in tables
    )
    return outcomes_df.groupBy("_batch_id", "outcome").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("hospital_id").alias("n_hospitals"),
    )
