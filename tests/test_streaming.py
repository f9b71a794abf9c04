"""Tests for streaming jobs, covering restarts, replayed micro-batches and late-arriving data."""

import time
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    data_files,
    make_download_row,
    make_df,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
)
from wardscore.feeds import CARE, DIRECTORY, READMISSIONS
from wardscore.jobs.curate import compact_incremental_table
from wardscore.session import session_setting
from wardscore.sources import landing
from wardscore.sources.inputs import DOWNLOADS_SCHEMA
from wardscore.sources.lakehouse import SCORECARD
from wardscore.streaming import curate, ingest, validation
from wardscore.streaming.runner import append_once, read_raw_stream


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends raw rows to a feed's source directory and reads it as a stream."""

    def append_and_read_stream(feed, *rows):
        make_raw_df(spark, feed, *rows).write.parquet(
            str(tmp_path / feed.name), mode="append"
        )
        return read_raw_stream(spark, feed, str(tmp_path / feed.name))

    return append_and_read_stream


def make_rate_row(facility_id, ingest_ts, start_date, rate):
    values = {
        "measure_id": "READM_30_HOSP_WIDE",
        "start_date": start_date,
        "predicted_readmission_rate": rate,
    }
    return make_raw_row(facility_id, ingest_ts, **values)


@pytest.mark.parametrize("place", ["lake", "remote_lake"])
def test_landed_files_are_ingested_exactly_once_across_restarts(spark, request, place):
    lake = request.getfixturevalue(place)
    csv_files = {1: "Score,Facility ID\n5,1\n5,1", 2: "Facility ID\n2"}
    download_rows = [
        make_download_row(file_id, CARE.name, "b1", text)
        for file_id, text in csv_files.items()
    ]
    downloads = make_df(spark, DOWNLOADS_SCHEMA, download_rows)
    landing_dir = lake.folder("landing")
    counts = []
    for incoming_file_id in (None, 1, 2, 2, None):
        landing.land(
            downloads.filter(downloads.file_id == incoming_file_id), landing_dir
        )
        ingest.start_ingestion_stream(
            lake, CARE, downloads, landing_dir
        ).awaitTermination()
        counts.append(lake.raw(CARE).read().count())
    assert counts == [0, 2, 3, 3, 3]


def test_latest_record_with_null_state_supersedes_late_arriving_rows(spark, lake):
    latest_df = make_raw_df(
        spark,
        DIRECTORY,
        make_raw_row("1", "2024-03-01"),
        make_raw_row("2", "2024-03-01", state="TX"),
    )
    older_df = make_raw_df(
        spark,
        DIRECTORY,
        make_raw_row("1", "2024-01-01", state="VA"),
        make_raw_row("2", "2024-01-01", state="VA"),
    )
    for batch in (latest_df, older_df, older_df):
        curate.upsert_curated_rows(lake, DIRECTORY, batch)
        assert collect_sorted_rows(
            curate.read_curated_rows(lake, DIRECTORY), "hospital_id", "state"
        ) == [("000002", "TX")]


def test_small_micro_batch_rewrites_no_files_until_compaction(spark, lake):
    def make_batch(n_rows, ingest_ts, state):
        return make_raw_df(
            spark,
            DIRECTORY,
            *[make_raw_row(str(i), ingest_ts, state=state) for i in range(n_rows)],
        )

    table = lake.incremental(DIRECTORY)
    curate.upsert_curated_rows(lake, DIRECTORY, make_batch(1000, "2024-01-01", "VA"))
    files_before = set(data_files(table.read()))
    curate.upsert_curated_rows(lake, DIRECTORY, make_batch(30, "2024-02-01", "TX"))
    assert files_before < set(data_files(table.read()))
    assert collect_sorted_rows(
        curate.read_curated_rows(lake, DIRECTORY).groupBy("state").count()
    ) == [("TX", 30), ("VA", 970)]
    assert collect_sorted_rows(
        compact_incremental_table(lake, DIRECTORY).groupBy("state").count()
    ) == [("TX", 30), ("VA", 970)]


def test_crash_between_sink_writes_does_not_lose_or_duplicate_rows(
    spark, lake, arrive, monkeypatch
):
    dimension = make_df(
        spark,
        "hospital_id string, state string",
        [{"hospital_id": "000001", "state": "VA"}],
    )
    rows = [
        make_rate_row(key, "2024-01-01", "07/01/2020", "0.1")
        for key in ("1", "2", None)
    ]

    def crash_on_quarantine(table, *args):
        if table == validation.quarantine_table(lake):
            raise OSError("disk gone")
        append_once(table, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk gone"):
        patch.setattr(validation, "append_once", crash_on_quarantine)
        validation.start_validation_stream(
            lake, arrive(READMISSIONS, *rows), dimension
        ).awaitTermination()
    assert validation.accepted_table(lake).exists()

    validation.start_validation_stream(
        lake, arrive(READMISSIONS), dimension
    ).awaitTermination()
    accepted = collect_sorted_rows(
        validation.accepted_table(lake).read(), "state", "predicted_readmission_rate"
    )
    assert accepted == [("VA", Decimal("0.1"))]
    quarantined = collect_sorted_rows(
        validation.quarantine_table(lake).read(), "facility_id", "outcome"
    )
    assert quarantined == [("2", "orphan"), (None, "bad_key")]


def test_scorecard_handles_early_arriving_measures_revisions_and_null_state(
    lake, arrive
):
    def update_scorecard(feed, *rows):
        curate.catch_up_scorecard(
            lake, {feed: arrive(feed, *rows)}, datetime(2024, 9, 1)
        )
        return collect_sorted_rows(
            lake.serving(SCORECARD).read(), "state", "readmission_rate_overall"
        )

    period_rows = [
        make_rate_row("1", "2024-02-01", "07/01/2019", "0.1"),
        make_rate_row("1", "2024-02-01", "07/01/2020", "0.3"),
    ]
    assert update_scorecard(READMISSIONS, *period_rows) == []
    assert update_scorecard(DIRECTORY, make_raw_row("1", "2024-02-01", state="VA")) == [
        ("VA", Decimal("0.2"))
    ]
    suppressed_row = make_rate_row("1", "2024-03-01", "07/01/2019", "N/A")
    stale_row = make_rate_row("1", "2024-01-01", "07/01/2020", "0.9")
    assert update_scorecard(READMISSIONS, suppressed_row, stale_row) == [
        ("VA", Decimal("0.3"))
    ]
    assert update_scorecard(DIRECTORY, make_raw_row("1", "2024-04-01")) == []


def test_running_streams_propagate_row_to_scorecard(lake, arrive):
    table = lake.serving(SCORECARD)
    curation_query = curate.start_curation_stream(
        lake, DIRECTORY, arrive(DIRECTORY), "200 milliseconds"
    )
    scorecard_query = curate.start_scorecard_stream(
        lake, lambda: datetime.fromisoformat("2024-09-01T02:00+02"), "200 milliseconds"
    )
    try:
        arrive(DIRECTORY, make_raw_row("1", state="VA"))
        deadline = time.monotonic() + 120
        while (
            not (table.exists() and table.partitions()) and time.monotonic() < deadline
        ):
            scorecard_query.awaitTermination(0.2)
    finally:
        curation_query.stop()
        scorecard_query.stop()
    assert collect_sorted_rows(table.read(), "hospital_id", "_gold_ts") == [
        ("000001", datetime(2024, 9, 1))
    ]


@pytest.mark.parametrize("place", ["lake", "remote_lake"])
def test_landing_dir_listing_avoids_one_task_per_file(
    spark, request, monkeypatch, place
):
    monkeypatch.setattr(landing, "SHARDS", 8)
    landing_dir = request.getfixturevalue(place).folder("landing")
    sc = spark.sparkContext
    landing.land(
        make_df(
            spark,
            DOWNLOADS_SCHEMA,
            [make_download_row(n, CARE.name, "b1", "a") for n in range(-20, 20)],
        ),
        landing_dir,
    )
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with session_setting(spark, f"{conf_prefix}.threshold", 4), session_setting(
        spark, f"{conf_prefix}.parallelism", 10_000
    ):
        sc.setJobGroup(landing_dir, "counting tasks")
        writer = (
            landing.stream_landed_files(spark, landing_dir)
            .coalesce(1)
            .writeStream.trigger(availableNow=True)
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        query = writer.start(
            format="noop", checkpointLocation=f"{landing_dir}-progress"
        )
        query.awaitTermination()
    tracker = sc.statusTracker()
    jobs = [
        job
        for group in (landing_dir, str(query.runId))
        for job in tracker.getJobIdsForGroup(group)
    ]
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in tracker.getJobInfo(job).stageIds
        )
        == 8
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 40


def test_micro_batch_is_read_once_and_marks_only_its_hospitals_as_changed(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    for keys in (["1", "2", None], ["2", "3"]):
        batch = make_raw_df(
            spark, DIRECTORY, *[make_raw_row(key, state="VA") for key in keys]
        )
        curate.upsert_curated_rows(
            lake, DIRECTORY, batch.mapInArrow(count_rows, batch.schema)
        )
    assert rows_read.value == 5
    changed_hospitals = spark.read.parquet(
        lake.folder(curate.CHANGED_HOSPITALS_PATH), recursiveFileLookup=True
    )
    assert collect_sorted_rows(changed_hospitals) == [
        ("000001",),
        ("000002",),
        ("000002",),
        ("000003",),
    ]
