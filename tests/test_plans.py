"""Tests for the physical plan properties that scalability depends on."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import data_files, make_raw_df, make_raw_row
from wardscore.errors import WardscoreError
from wardscore.feeds import FEEDS, MEASURE_FEEDS, READMISSIONS
from wardscore.operators.layout import repartition_into_files
from wardscore.operators.ranking import with_percentile
from wardscore.plans import scorecard, silver
from wardscore.queries import audits, dashboard
from wardscore.queries.views import Views
from wardscore.scratch import scratch_folder, staged
from wardscore.session import session_setting
from wardscore.streaming import validation
from wardscore.streaming.runner import read_raw_stream


@pytest.mark.parametrize(
    "query",
    [
        dashboard.top_hospitals,
        dashboard.hospital_lookup,
        dashboard.latest_dq_run,
        dashboard.gold_freshness,
        audits.scorecard_lineage,
        audits.vocabulary_lookup,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, small_dir, plan_of, query
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert not re.findall(
            r"Python|InArrow|Cartesian|Broadcast", plan_of(query(spark, small_dir))
        )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, small_dir, plan_of
):
    nodes = re.findall(
        r"Exchange|partial_max|Window", plan_of(Views(spark, small_dir).hospitals())
    )
    assert nodes == ["Exchange", "partial_max"]


@pytest.mark.parametrize("feed", FEEDS)
def test_deduplicate_and_validate_uses_one_scan_and_one_shuffle(
    spark, small_dir, plan_of, feed
):
    plan = plan_of(
        silver.deduplicate_and_validate(feed, Views(spark, small_dir).raw(feed))
    )
    assert re.findall("Exchange|FileScan", plan) == ["Exchange", "FileScan"]


def test_yearly_scorecard_scans_each_raw_table_once(spark, small_dir, plan_of):
    assert (
        plan_of(
            scorecard.build_yearly(Views(spark, small_dir).raw_tables(), F.lit(None))
        ).count("FileScan")
        == 4
    )


def test_lineage_scans_each_measure_feed_once(spark, small_dir, plan_of):
    plan = plan_of(audits.scorecard_lineage(spark, small_dir))
    assert [plan.count(feed.raw_table) for feed in MEASURE_FEEDS] == [1, 1, 1]


def test_hospital_lookup_filters_by_state_before_deduplicating_measures(
    spark, small_dir, plan_of
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = plan_of(dashboard.hospital_lookup(spark, small_dir))
    nodes = re.findall(r"partial_max|LeftSemi|bronze_readmissions|bronze_hcahps", plan)
    for scan in ("bronze_readmissions", "bronze_hcahps"):
        assert nodes[nodes.index(scan) - 2 : nodes.index(scan)] == [
            "partial_max",
            "LeftSemi",
        ]


def test_peer_ranking_window_runs_over_aggregated_counts(spark, small_dir, plan_of):
    plan = plan_of(Views(spark, small_dir).rating_benchmarks())
    assert "rank(" not in plan
    assert re.findall(r"Window \[(\w+\(\w+)", plan) == ["sum(n_equal"]


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so a few megabytes behave like a large table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


def test_percentile_ranking_uses_skew_join_for_hot_key(
    spark, plan_of, nothing_fits_a_broadcast
):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS peer", "3 AS rating"
    )
    ranked = with_percentile(df, ["peer"], "rating")
    assert ranked.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(ranked)


def test_validation_stream_writes_hot_key_with_multiple_tasks(
    spark, lake, nothing_fits_a_broadcast
):
    row = make_raw_df(
        spark, READMISSIONS, make_raw_row(None, measure_id="m", start_date="07/01/2020")
    ).first()
    facility_id = F.expr("lpad(string(if(id % 3 = 0, 0, id % 1000)), 6, '0')")
    values = {
        **{name: F.lit(value) for name, value in row.asDict().items()},
        "facility_id": facility_id,
    }
    df = spark.range(90_000).withColumns(
        {**values, "measure_name": F.col("id").cast("string")}
    )
    df.to(StructType.fromDDL(READMISSIONS.raw_schema)).write.parquet(
        lake.folder("inbox")
    )
    dimension = spark.range(1000).selectExpr(
        "lpad(string(id), 6, '0') AS hospital_id", "'VA' AS state"
    )

    stream = read_raw_stream(spark, READMISSIONS, lake.folder("inbox"))
    validation.start_validation_stream(lake, stream, dimension).awaitTermination()
    hot_key_df = validation.accepted_table(lake).read().filter("hospital_id = '000000'")
    assert hot_key_df.select("_metadata.file_name").distinct().count() > 1


def test_scorecard_pushes_down_measure_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(Views(spark, small_dir).scorecard())
    assert plan.count("FileScan") == 4
    assert re.search(r"Filter .*H_OVERALL.*\n.*FileScan", plan)
    assert not re.findall("footnote|bottom_box_percent|number_of_discharges", plan)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark, "a").startswith(checkpoint_dir)
    assert scratch_folder(spark, "a") != scratch_folder(spark, "a")


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        paths = data_files(staged_df)
        assert staged_df.count() == 3
    assert paths
    assert not any(path.exists() for path in paths)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(WardscoreError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "a")


def test_clustered_write_does_not_duplicate_key_columns_in_shuffle(spark, capsys):
    df = spark.range(10).selectExpr(
        "string(id) AS hospital_id", "string(id % 2) AS state"
    )
    repartition_into_files(df, "state", ["hospital_id"], {"0": 1, "1": 1}).explain(
        "formatted"
    )
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert re.findall(r"(\w+)#", shuffle_input) == ["hospital_id", "state", "_task"]
