"""Materialize intermediate results in shared storage to truncate lineage and survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wardscore.errors import WardscoreError
from wardscore.session import SPLITTABLE_PARQUET, run_concurrently, session_setting
from wardscore.sources import files

Key = TypeVar("Key")
Store = Callable[[DataFrame], DataFrame]

LOCAL_SCRATCH_VARIABLE = "WARDSCORE_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _scratch_root(spark: SparkSession) -> str:
    """A folder below `spark.checkpoint.dir`.

    Only a session on a single machine may go without that setting. It then uses the folder named in
    the environment variable `WARDSCORE_LOCAL_SCRATCH`, or else its warehouse.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise WardscoreError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{base_dir.rstrip('/')}/wardscore"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**SPLITTABLE_PARQUET).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back. The files are kept, since a lazy result may depend on them."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, label))


def _write_and_reload_all(
    frames: Mapping[Key, DataFrame], base_dir: str
) -> dict[Key, DataFrame]:
    writes = [
        partial(_write_and_reload, df, f"{base_dir}/{index}")
        for index, df in enumerate(frames.values())
    ]
    return dict(
        zip(frames, run_concurrently(_get_session(frames), writes), strict=True)
    )


def _get_session(frames: Mapping[Key, DataFrame]) -> SparkSession:
    return next(iter(frames.values())).sparkSession


def materialize_all(
    frames: Mapping[Key, DataFrame], label: str
) -> dict[Key, DataFrame]:
    """Materialize multiple DataFrames from the same session concurrently."""
    return _write_and_reload_all(frames, scratch_folder(_get_session(frames), label))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` in a temporary directory that is deleted when the context exits."""
    with files.temporary_folder(
        df.sparkSession, _scratch_root(df.sparkSession)
    ) as temp_dir:
        yield _write_and_reload(df, f"{temp_dir}/rows")


@contextmanager
def staged_all(frames: Mapping[Key, DataFrame]) -> Iterator[dict[Key, DataFrame]]:
    """Materialize multiple DataFrames from the same session concurrently, and delete the files on exit."""
    spark = _get_session(frames)
    with files.temporary_folder(spark, _scratch_root(spark)) as temp_dir:
        yield _write_and_reload_all(frames, temp_dir)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes the intermediate results of a multi-step job, and delete them on exit.

    Materialized results are never recomputed, so eager shuffle file cleanup is enabled.
    """
    with (
        files.temporary_folder(spark, _scratch_root(spark)) as temp_dir,
        session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"),
    ):
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{uuid.uuid4().hex}")
