"""Tests for audits and estimates that have no SQL definition, checked against exact counts."""

import json

import pytest

from tests.support import assert_matches, connect_duckdb
from wardscore.feeds import CARE
from wardscore.plans import raw_audits
from wardscore.queries import audits
from wardscore.queries.definitions import load_definition


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_facility_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        f"""SELECT DISTINCT table_name, _batch_id, count(*) OVER batch, count(DISTINCT hospital_id) OVER batch,
            count(DISTINCT hospital_id) OVER (PARTITION BY table_name ORDER BY _batch_id)
        FROM ({load_definition("raw_facility_rows")}) WINDOW batch AS (PARTITION BY table_name, _batch_id)"""
    )
    estimates = audits.approx_facility_counts(spark, data_dir).collect()
    for estimate, expected in zip(
        sorted(estimates), sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_approx_facility_counts_handle_high_cardinality_and_all_null_batches(spark):
    raw_df = spark.range(600_001).selectExpr(
        "if(id < 600000, string(id % 400000), NULL) AS facility_id",
        "string(id DIV 300000) AS _batch_id",
    )
    estimates = [
        count
        for row in sorted(
            raw_audits.estimate_facility_coverage({CARE: raw_df}).collect()
        )
        for count in row[3:]
    ]
    assert estimates == pytest.approx(
        [300_000, 300_000, 300_000, 400_000, 0, 400_000], rel=0.05
    )


def test_reject_counts_match_reconciliation_dropped_counts(spark, data_dir):
    rejects_df = audits.silver_rejects(spark, data_dir)
    dropped_counts = connect_duckdb(data_dir).sql(
        f"""SELECT table_name, _batch_id, reason, count FROM ({load_definition("layer_reconciliation")})
        UNPIVOT (count FOR reason IN (bad_key_rows AS bad_key, no_state_rows AS no_state)) WHERE count > 0"""
    )
    assert_matches(
        rejects_df.groupBy("table_name", "_batch_id", "reason").count(), dropped_counts
    )
    assert all(json.loads(row.record) for row in rejects_df.collect())
