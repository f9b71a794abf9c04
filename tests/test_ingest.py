"""Tests for ingesting and replaying source files."""

import re

import pytest
from pyspark.errors import PySparkException

from tests.support import make_download_row, make_df, collect_sorted_rows
from wardscore.feeds import CARE
from wardscore.sources import landing
from wardscore.sources.inputs import DOWNLOADS_SCHEMA


@pytest.fixture
def downloads(spark):
    return lambda *files: make_df(
        spark,
        DOWNLOADS_SCHEMA,
        [make_download_row(file_id, *file) for file_id, file in enumerate(files)],
    )


def test_landing_preserves_content_and_strips_bom_on_read(downloads, tmp_path):
    texts = ["", "a\n", '\ufeffFacility ID\r\n"é\n"\r']
    downloads_df = downloads(*[(CARE.name, "b1", text) for text in (*texts, None)])
    landing_dir = str(tmp_path / "a b%")
    landing.land(downloads_df, landing_dir)
    assert [file.read_bytes().decode() for file in sorted(tmp_path.rglob("*.txt"))] == [
        f"{text}\n" for text in texts
    ]
    texts_without_bom = [text.removeprefix("\ufeff") for text in texts]
    assert collect_sorted_rows(
        landing.read_landed_downloads(downloads_df, landing_dir), "file_id", "csv_text"
    ) == list(enumerate(texts_without_bom))


def test_landed_file_without_download_row_raises(downloads, tmp_path):
    landing.land(downloads((CARE.name, "b1", "Score\n1")), str(tmp_path))
    with pytest.raises(PySparkException, match="landed file 0"):
        landing.read_landed_downloads(downloads(), str(tmp_path)).collect()


def test_appends_to_landing_directory_partitioned_by_file_id(downloads, tmp_path):
    downloads_df = downloads((CARE.name, "b1", "a"), (CARE.name, "b1", "b"))
    landing_dir = str(tmp_path / "landing")
    downloads_df.filter("file_id = 0").select("file_id", "csv_text").write.partitionBy(
        "file_id"
    ).text(landing_dir)
    landing.land(downloads_df, landing_dir)
    assert collect_sorted_rows(
        landing.read_landed_downloads(downloads_df, landing_dir), "file_id", "csv_text"
    ) == [(0, "a"), (1, "b")]
