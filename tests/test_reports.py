"""Tests for reports and published tables, using hand-computed expected values."""

from datetime import date

import pytest

from tests.support import (
    make_download_row,
    make_raw_row,
    collect_sorted_rows,
    write_inputs,
)
from wardscore.feeds import CARE
from wardscore.operators.frames import from_rows
from wardscore.plans import benchmarks, quality_log, reports
from wardscore.queries import curation, ingestion
from wardscore.sources.inputs import CHECK_LOG_SCHEMA


@pytest.fixture
def ranked(spark):
    """Return a function that ranks eleven VA hospitals (the last two unrated) and nine in TX for a given null policy."""
    ratings = [("VA", rating) for rating in (1, 2, 2, 3, 3, 3, 4, 4, 5, None, None)] + [
        ("TX", 5)
    ] * 9
    rows = [
        (f"{i:02d}", "", state, "acute", rating)
        for i, (state, rating) in enumerate(ratings)
    ]
    schema = "hospital_id string, hospital_name string, state string, hospital_type string, overall_rating int"
    hospitals = from_rows(spark, rows, schema)
    return lambda nulls: benchmarks.with_peer_percentiles(
        hospitals, benchmarks.RATING_PERCENTILE, nulls=nulls
    )


def collect_rows(df, *columns):
    return list(map(tuple, df.select(*columns).collect()))


def test_rankings_exclude_small_peer_groups_and_null_percentiles(ranked):
    columns = ("hospital_id", "peer_pctile")
    assert collect_rows(reports.top_hospitals(ranked("last"), 3), *columns) == [
        ("09", 90),
        ("10", 90),
        ("08", 80),
    ]
    assert collect_rows(reports.bottom_hospitals(ranked("last"), 3), *columns) == [
        ("00", 0),
        ("01", 10),
        ("02", 10),
    ]
    expected = [100, 75, 75, 37.5, 37.5, 37.5, 12.5, 12.5, 0]
    assert [
        value
        for (value,) in collect_rows(
            reports.top_hospitals(ranked("exclude")), "peer_pctile"
        )
    ] == expected


def test_histogram_has_separate_bin_for_100_and_excludes_nulls(ranked):
    histogram = reports.percentile_histogram(ranked("exclude"))
    assert collect_rows(histogram, "*") == [
        (0, 10),
        (10, 2),
        (35, 3),
        (75, 2),
        (100, 1),
    ]


def test_latest_run_is_sorted_lexicographically_by_severity_then_result(spark):
    results = map(
        str.split,
        ["b HARD pass", "b SOFT pass", "a WARN pass", "b WARN warn", "b SOFT fail"],
    )
    log = from_rows(
        spark,
        [(run, None, "t", "c", *outcome, 0, "") for run, *outcome in results],
        CHECK_LOG_SCHEMA,
    )
    expected = [("WARN", "warn"), ("SOFT", "fail"), ("SOFT", "pass"), ("HARD", "pass")]
    assert (
        collect_rows(quality_log.get_latest_run(log), "severity", "result") == expected
    )


def test_measure_name_mapping_uses_only_latest_record(spark, tmp_path):
    names = [
        ("1", "2024-01-01", " WAIT "),
        ("2", "2024-01-01", "wait"),
        ("2", "2024-02-01", "Delay"),
    ]
    input_dir = write_inputs(
        tmp_path,
        bronze_timely_care=[
            make_raw_row(key, ingest_ts, measure_id="m", measure_name=name)
            for key, ingest_ts, name in names
        ],
        measure_vocabulary=[
            {"spelling": "wait", "canonical_name": "Emergency wait", "topic": "care"}
        ],
    )
    actual = collect_sorted_rows(
        curation.silver_named_measures(spark, input_dir),
        "hospital_id",
        "standard_name",
        "is_mapped",
    )
    assert actual == [("000001", "Emergency wait", True), ("000002", "Delay", False)]


def test_load_verification_reconciles_source_and_stored_rows_one_to_one(
    spark, tmp_path
):
    csv_files = [
        ("held", "Score\n1\n1\n1\n2"),
        ("new", "Score\n5\n5"),
        ("broken", "Score\n7"),
        ("broken", None),
    ]
    input_dir = write_inputs(
        tmp_path,
        bronze_timely_care=[
            make_raw_row(None, batch="held", score=score) for score in ("1", "1", " 2")
        ],
        feed_files=[
            make_download_row(file_id, CARE.name, batch_id, text)
            for file_id, (batch_id, text) in enumerate(csv_files)
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(ingestion.load_verification(spark, input_dir))
    ] == [
        ("broken", "failed", 1, 1, 0, 1, 0, False),
        ("held", "skipped", 0, 4, 3, 2, 1, False),
        ("new", "loaded", 0, 2, 2, 0, 0, True),
    ]
