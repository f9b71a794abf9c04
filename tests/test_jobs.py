"""Tests for the curate, publish and end-to-end refresh jobs, including reruns and interrupted runs."""

import json
from datetime import date, datetime

import pytest

from tests.support import (
    data_files,
    make_download_row,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    write_inputs,
)
from wardscore.errors import MissingTableError
from wardscore.feeds import CARE, DIRECTORY, FEEDS
from wardscore.functions.times import timestamp_literal
from wardscore.jobs.curate import curate, merge_batches_in_order, merge_new_rows
from wardscore.jobs.publish import (
    merge_yearly_scorecards,
    publish_features,
    refresh_rating_benchmarks,
)
from wardscore.jobs.run import Run
from wardscore.jobs.upsert import upsert
from wardscore.plans import benchmarks, scorecard, silver
from wardscore.queries.curation import silver_hospital
from wardscore.sources.inputs import Inputs

RUN = Run.at(datetime(2024, 9, 1))


@pytest.fixture
def inputs(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "inputs",
        bronze_hospital_general=[make_raw_row("1", state="VA")],
        feed_files=[
            make_download_row(1, DIRECTORY.name, "new", "Facility ID,State\n2,tx\n"),
            make_download_row(
                2, CARE.name, "new", "Facility ID,Measure ID,Score\n2,OP_18b,99.5\n"
            ),
        ],
    )
    return Inputs(spark, data_dir)


def make_directory_only_feeds(spark, *rows):
    return {
        feed: make_raw_df(spark, feed, *(rows if feed is DIRECTORY else ()))
        for feed in FEEDS
    }


def test_missing_input_fails_before_any_write(spark, lake, tmp_path):
    with pytest.raises(MissingTableError, match="bronze_hospital_general"):
        silver_hospital(spark, str(tmp_path))
    with pytest.raises(MissingTableError, match="silver_hospital"):
        curate(lake, CARE, make_raw_df(spark, CARE), RUN.now)
    assert not list(tmp_path.iterdir())


def test_latest_row_without_state_is_quarantined_and_existing_row_is_preserved(
    spark, lake
):
    old_row = make_raw_row("1", "2024-01-01", state="VA")
    history_df = make_raw_df(
        spark,
        DIRECTORY,
        old_row,
        make_raw_row(" 000001", state=" "),
        make_raw_row(" ", state="TX"),
    )
    assert silver.hospitals(history_df).isEmpty()

    curate(lake, DIRECTORY, make_raw_df(spark, DIRECTORY, old_row), RUN.now)
    for _ in range(2):
        curate(lake, DIRECTORY, history_df, RUN.now)
    assert collect_sorted_rows(
        lake.curated(DIRECTORY).read(), "hospital_id", "state"
    ) == [("000001", "VA")]
    rejects = collect_sorted_rows(
        lake.rejects(DIRECTORY).read(), "reason", "hospital_id", "record"
    )
    assert [row[:2] for row in rejects] == [("bad_key", None), ("no_state", "000001")]
    assert json.loads(rejects[0][2])["facility_id"] == " "


def test_only_rows_above_the_high_water_mark_are_merged(spark, lake):
    initial_row = make_raw_row("1", "2024-02-01", measure_id="m", score="first")
    late_row = make_raw_row("2", "2024-02-01", measure_id="m", score="too late")
    table = lake.incremental(CARE)
    merge_new_rows(lake, CARE, make_raw_df(spark, CARE, initial_row), 1)
    initial_files = data_files(table.read())
    merge_new_rows(lake, CARE, make_raw_df(spark, CARE, initial_row, late_row), 2)
    assert data_files(table.read()) == initial_files

    merge_new_rows(
        lake,
        CARE,
        make_raw_df(
            spark, CARE, initial_row, make_raw_row("3", "2024-03-01", measure_id="m")
        ),
        3,
    )
    assert collect_sorted_rows(table.read(), "hospital_id", "run_no") == [
        ("000001", 1),
        ("000003", 3),
    ]
    assert set(initial_files) < set(data_files(table.read()))
    assert table.notes() == {"high_water_mark": "2024-03-01T00:00:00"}


def test_single_pass_merge_matches_sequential_upserts(spark, lake, awkward_dir):
    raw_df = Inputs(spark, awkward_dir).raw(DIRECTORY)
    sequential_table = lake.table("one_by_one")
    for (batch_id,) in collect_sorted_rows(
        merge_batches_in_order(lake, raw_df, RUN.now), "_batch_id"
    ):
        upsert(
            sequential_table,
            silver.hospitals(raw_df.filter(raw_df._batch_id == batch_id)),
            DIRECTORY.keys,
        )
    assert collect_sorted_rows(
        lake.curated(DIRECTORY).read().drop("_silver_ts")
    ) == collect_sorted_rows(sequential_table.read())


def test_rebuilding_one_year_preserves_other_years(spark, lake):
    table = lake.serving("yearly")
    rows = [
        make_raw_row("1", "2023-12-31T23:59:59.999999", state="VA"),
        make_raw_row("1", "2024-01-01", state="VA"),
    ]
    merge_yearly_scorecards(table, make_directory_only_feeds(spark, *rows), RUN.now)
    revised_rows = [
        make_raw_row("1", "2023-02-01", state="OH"),
        make_raw_row("1", "2024-02-01", state="TX"),
    ]
    merge_yearly_scorecards(
        table, make_directory_only_feeds(spark, *revised_rows), RUN.now, years=[2024]
    )
    assert collect_sorted_rows(table.read(), "year", "state") == [
        (2023, "VA"),
        (2024, "TX"),
    ]


def test_overwriting_one_feature_date_preserves_other_dates(spark, lake):
    earlier_date = date(2024, 1, 2)
    later_date = date(2024, 7, 1)
    publish_features(
        lake,
        make_directory_only_feeds(spark, make_raw_row("1", "2024-01-01", state="VA")),
        [earlier_date, later_date],
    )
    features_df = publish_features(
        lake,
        make_directory_only_feeds(spark, make_raw_row("1", state="TX")),
        [later_date],
    )
    assert collect_sorted_rows(features_df, "as_of_date", "state") == [
        (earlier_date, "VA"),
        (later_date, "TX"),
    ]


def test_correction_overwrites_only_affected_state_partitions(spark, lake):
    states = {"1": "VA", "2": "TX", "3": "OH", "4": "NY", "5": "GU"}
    history_df = make_raw_df(
        spark,
        DIRECTORY,
        *[make_raw_row(key, "2024-01-01", state=state) for key, state in states.items()]
    )
    table = lake.serving("benchmarks")
    table.overwrite(
        benchmarks.rating_benchmarks(
            scorecard.build_base(
                silver.hospitals(history_df), timestamp_literal(RUN.now)
            )
        )
    )
    unchanged_files = data_files(table.read(partitions=["OH", "NY"]))

    moved_row = make_raw_row("1", state="TX")
    unchanged_row = make_raw_row("3", state="OH")
    null_state_row = make_raw_row("5")
    correction_df = make_raw_df(
        spark, DIRECTORY, moved_row, unchanged_row, null_state_row
    )
    assert refresh_rating_benchmarks(table, correction_df) == {"VA", "TX", "GU"}
    assert collect_sorted_rows(table.read(), "state", "peer_group_size") == [
        ("NY", 1),
        ("OH", 1),
        ("TX", 2),
        ("TX", 2),
    ]
    assert table.partitions() == {"TX", "OH", "NY"}
    assert data_files(table.read(partitions=["OH", "NY"])) == unchanged_files
