"""End-to-end CLI tests, from CSV files to dashboard tiles."""

import re

from tests.support import connect_duckdb, collect_sorted_rows
from wardscore.cli import main
from wardscore.feeds import DIRECTORY
from wardscore.queries.catalog import all_queries
from wardscore.sources.lakehouse import Lakehouse


def test_builds_dashboard_from_csv_files(spark, tmp_path, capsys):
    csv_dir = tmp_path / "downloads"
    lake_root = str(tmp_path / "lakehouse")
    (csv_dir / DIRECTORY.name).mkdir(parents=True)
    (csv_dir / DIRECTORY.name / "all.csv").write_text(
        "Facility ID,State,Hospital overall rating\n7,va,4\n8,TX,N/A\n"
    )

    for _ in range(2):
        assert (
            main(
                [
                    "refresh",
                    "--csv",
                    str(csv_dir),
                    "--lakehouse",
                    lake_root,
                    "--run-id",
                    "first",
                ]
            )
            == 0
        )
    assert "run first published 2 hospitals" in capsys.readouterr().out
    assert main(["dashboard", "--lakehouse", lake_root, "--state", "VA"]) == 0

    lake = Lakehouse(spark, lake_root)
    assert lake.raw(DIRECTORY).read().count() == 2
    assert collect_sorted_rows(
        lake.tile("hospital_lookup").read(), "hospital_id", "overall_rating"
    ) == [("000007", 4)]
    assert main(["table", "gold/gold_scorecard", "--lakehouse", lake_root]) == 0
    assert "000008" in capsys.readouterr().out
    statement = "SELECT hospital_id FROM gold_hospital_scorecard WHERE state = :state"
    assert (
        main(["sql", statement, "--lakehouse", lake_root, "--parameter", "state", "VA"])
        == 0
    )
    assert re.findall("[0-9]+", capsys.readouterr().out) == ["000007"]


def test_query_writes_output_to_parquet(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "bronze_summary",
                "--inputs",
                small_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["query", "dq_gate", "--inputs", str(tmp_path)]) == 1
    assert "dq_run_log is missing" in capsys.readouterr().err
    assert (
        main(
            [
                "refresh",
                "--csv",
                str(tmp_path / "nowhere"),
                "--lakehouse",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "no download folder" in capsys.readouterr().err


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
