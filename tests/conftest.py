import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs
from wardscore.session import build_session, local_settings, session_setting
from wardscore.sources.lakehouse import Lakehouse
from wardscore.sources.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        **local_settings(os.cpu_count() or 2),
        # The optimizing JIT compiler isn't worth its cost for thousands of tiny plans, and their UI history is unused.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake house"))


@pytest.fixture
def remote_lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    """Return a lakehouse that is accessible only through the Hadoop FileSystem client."""
    host = f"remote{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{host}.link./data", tmp_path.as_uri()
    )
    return Lakehouse(spark, f"viewfs://{host}/data/lake")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        with session_setting(
            df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def write_sorts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[bool]]:
    """Record whether Spark would sort rows by partition column at the time of each partitioned write."""
    sort_flags, original_write = [], Table._write

    def spy_write(table: Table, *args: object) -> int:
        if table.partition_by:
            (plan,) = spark.sql(
                "EXPLAIN INSERT INTO partitioned SELECT id, id % 2 FROM range(9)"
            ).first()
            assert "WriteFiles" in plan
            sort_flags.append("Sort [" in plan)
        return original_write(table, *args)

    spark.sql(
        "CREATE TABLE partitioned (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )
    monkeypatch.setattr(Table, "_write", spy_write)
    yield sort_flags
    spark.sql("DROP TABLE partitioned")


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
