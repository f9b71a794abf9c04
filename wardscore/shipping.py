"""Distribute this package to Spark's Python workers so they can import it without installing it."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from wardscore.scratch import scratch_folder
from wardscore.sources import files

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors via shared storage, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{scratch_folder(spark, __package__)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.to_uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)
