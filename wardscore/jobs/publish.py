"""Publish the serving tables and the dashboard's result sets."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import DIRECTORY, FEEDS, READMISSIONS, FeedTables
from wardscore.functions.times import timestamp_literal
from wardscore.jobs.run import Run
from wardscore.jobs.upsert import replace_keys
from wardscore.jobs.validate import check_and_log
from wardscore.operators.frames import from_rows
from wardscore.operators.history import diff
from wardscore.operators.merge import semi_join, anti_join
from wardscore.plans import benchmarks, quality_log, reports, scorecard, silver, trends
from wardscore.scratch import staged
from wardscore.session import run_concurrently
from wardscore.sources.lakehouse import BENCHMARKS, SCORECARD, TRENDS, Lakehouse
from wardscore.sources.table import Table


class QualityGateResult(NamedTuple):
    """Failure and warning counts for one publish attempt, and whether the scorecard was published."""

    hard_failures: int
    soft_failures: int
    warnings: int
    published: bool


def publish(lake: Lakehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a serving table, including its schema, and read it back."""
    table = lake.serving(name)
    table.overwrite(rows)
    return table.read()


def publish_ranked(lake: Lakehouse, rows: DataFrame) -> DataFrame:
    """Publish a scorecard, then publish and return the peer benchmarks computed from the stored copy."""
    return publish(
        lake,
        BENCHMARKS,
        benchmarks.with_peer_percentiles(publish(lake, SCORECARD, rows)),
    )


def publish_all(lake: Lakehouse, now: datetime) -> None:
    """Rebuild the scorecard, its benchmarks and the readmission trends from the stored curated tables."""
    curated_dfs = lake.curated_tables()
    tasks = [
        partial(
            publish_ranked, lake, scorecard.build(curated_dfs, timestamp_literal(now))
        ),
        partial(
            publish, lake, TRENDS, trends.readmission_trends(curated_dfs[READMISSIONS])
        ),
    ]
    run_concurrently(lake.spark, tasks)


def publish_if_checks_pass(lake: Lakehouse, run: Run) -> QualityGateResult:
    """Run and log quality checks on all four curated tables, and publish the scorecard unless a HARD check fails."""
    curated_dfs = lake.curated_tables()
    (decision,) = quality_log.evaluate_quality_gate(
        check_and_log(lake, curated_dfs, FEEDS, run)
    ).collect()
    if not decision.is_blocked:
        publish(
            lake, SCORECARD, scorecard.build(curated_dfs, timestamp_literal(run.now))
        )
    return QualityGateResult(
        decision.hard_failures,
        decision.soft_failures,
        decision.warnings,
        not decision.is_blocked,
    )


def merge_yearly_scorecards(
    table: Table, raw_dfs: FeedTables, now: datetime, years: Sequence[int] | None = None
) -> None:
    """Upsert a scorecard per ingestion year (all years by default) into a table keyed by hospital and year."""
    with staged(
        scorecard.build_yearly(raw_dfs, timestamp_literal(now), years)
    ) as scorecards_df:
        replace_keys(table, scorecards_df, scorecards_df, ["hospital_id", "year"])


def publish_features(
    lake: Lakehouse, raw_dfs: FeedTables, dates: Sequence[date]
) -> DataFrame:
    """Write the point-in-time features for `dates`, keeping all other snapshots. Returns the whole table."""
    table = lake.features()
    table.replace_partitions(
        scorecard.build_feature_snapshots(raw_dfs, dates),
        [day.isoformat() for day in dates],
    )
    return table.read()


def refresh_rating_benchmarks(table: Table, new_raw_df: DataFrame) -> set[str]:
    """Incrementally update rating benchmarks from new directory rows, and return the rewritten state partitions.

    `new_raw_df` must have been ingested after all of the table's source data. Its latest records then
    supersede the stored rows, so history is not reread. Peer groups never span states, so only the
    previous and current states of the incoming hospitals are reranked, and only partitions that
    change are rewritten. A state partition with no remaining hospitals is dropped.
    """
    with staged(silver.get_latest_records(DIRECTORY, new_raw_df)) as latest_df:
        incoming_df = latest_df.filter(silver.has_state()).withColumn(
            "year", F.year("_ingest_ts")
        )
        superseded_df = semi_join(table.read(), latest_df, DIRECTORY.keys)
        affected_states = table.partitions_of(
            incoming_df.select("state").union(superseded_df.select("state"))
        )
        before_df = table.read(partitions=affected_states)
        retained_df = anti_join(before_df, latest_df, DIRECTORY.keys)
        hospitals_df = retained_df.select(*benchmarks.HOSPITAL_COLUMNS).union(
            incoming_df.select(*benchmarks.HOSPITAL_COLUMNS)
        )
        with staged(benchmarks.rating_benchmarks(hospitals_df)) as after_df:
            changed_states = table.partitions_of(
                diff(before_df, after_df, ["state", "hospital_id"], after_df.columns)
            )
            if changed_states:
                table.replace_partitions(
                    after_df.filter(F.col("state").isin(*changed_states)),
                    changed_states,
                )
    return changed_states


def refresh_dashboard(
    lake: Lakehouse, check_log: DataFrame, state: str, now: datetime
) -> DataFrame:
    """Overwrite the stored result of each dashboard tile, and return the tiles with their row counts.

    The benchmarks table contains every scorecard column, so the tiles read a single snapshot of that table
    and cannot mix data from different builds.
    """
    benchmarks_df = lake.serving(BENCHMARKS).read()
    tiles = {
        "hospitals_tracked": reports.hospitals_tracked(benchmarks_df),
        "national_avg_rating": reports.national_avg_rating(benchmarks_df),
        "state_summary": reports.state_summary(benchmarks_df),
        "top_hospitals": reports.top_hospitals(benchmarks_df),
        "bottom_hospitals": reports.bottom_hospitals(benchmarks_df),
        "percentile_histogram": reports.percentile_histogram(benchmarks_df),
        "readmission_by_type": reports.readmission_by_type(benchmarks_df),
        "hospital_lookup": reports.hospital_lookup(benchmarks_df, state),
        "latest_dq_run": quality_log.get_latest_run(check_log),
        "gold_freshness": reports.scorecard_freshness(benchmarks_df, now),
    }
    writes = [partial(lake.tile(name).overwrite, df) for name, df in tiles.items()]
    row_counts = zip(tiles, run_concurrently(lake.spark, writes), strict=True)
    summary_rows = [
        (name, position, n_rows)
        for position, (name, n_rows) in enumerate(row_counts, 1)
    ]
    return from_rows(
        lake.spark, summary_rows, "tile string, position int, n_rows bigint"
    )
