"""The `warc` Spark data source, with one row per record.

Predicates on header columns are pushed down and evaluated before the payload is read. Payloads are
skipped if the schema omits `payload`. WARC headers without a dedicated column go in the `headers` map.
A corrupt file fails the read with an error that includes its path.

Spark 4.1 shares pushed-down predicates across all uses of one `load()`. Call `load()` for each query,
or use `read_warc`, whose result is safe to reuse.
"""

import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.llm.storage import resolve_filesystem
from wardscore.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_header_block,
    encode_record,
    read_records,
)

# WARC headers exposed as dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "http_status": "int",
    "http_content_type": "string",
    "file": "string",
    "headers": "map<string, string>",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_FILTERABLE_COLUMNS = COLUMN_TYPES.keys() - {"headers", "http_headers", "payload"}

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 2 << 10


def _can_push_down(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _can_push_down(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, row: Mapping) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _build_header_row(record: Record, path: str) -> dict:
    remaining_headers = dict(record.headers)
    return {
        **{
            column: remaining_headers.pop(header.lower(), None)
            for column, header in HEADER_COLUMNS.items()
        },
        "content_length": int(remaining_headers.pop("content-length")),
        "http_status": record.http_status,
        "http_content_type": record.http_headers.get("content-type"),
        "file": path,
        "headers": remaining_headers,
        "http_headers": record.http_headers,
    }


@dataclass
class _FilePartition(ds.InputPartition):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads a single file, or all `*.warc` and `*.warc.gz` files under a directory.

    The `partition_bytes` option sets the target partition size.
    """

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path, self._schema = options["path"], schema
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._conditions = list(filter(_can_push_down, filters))
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[_FilePartition]:
        """Pack small files into partitions. Files are never split, since a payload may resemble a record boundary."""
        partitions, size = [_FilePartition([])], 0
        for archive in self._archives():
            if size and size + archive.size > self._partition_bytes:
                partitions.append(_FilePartition([]))
                size = 0
            partitions[-1].paths.append(archive.path)
            size += archive.size
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        size = 0
        for row in chain.from_iterable(map(self._wanted_rows, partition.paths)):
            rows.append(row)
            size += _HEADER_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _archives(self) -> list[FileInfo]:
        file_system, location = resolve_filesystem(self._path)
        if (path_info := file_system.get_file_info(location)).type == FileType.File:
            return [path_info]
        entries = file_system.get_file_info(FileSelector(location, recursive=True))
        archives = (
            info
            for info in entries
            if info.is_file and info.base_name.endswith((".warc", ".warc.gz"))
        )
        return sorted(archives, key=lambda info: info.path)

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        file_system, _ = resolve_filesystem(self._path)
        needs_payload = "payload" in self._schema.names
        with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
            try:
                for record in read_records(file):
                    row = _build_header_row(record, path)
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self._conditions
                    ):
                        yield (
                            row | {"payload": record.payload()}
                            if needs_payload
                            else row
                        )
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends files of about `file_bytes` to a directory, staged with an `.open` suffix until the job commits.

    Only files from each task's successful attempt are renamed on commit, so retries create no duplicates.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 << 20))
        self._compression_level = int(options.get("compression_level", 1))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, location = resolve_filesystem(self._path)
        file_system.create_dir(location)
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        message = _WarcCommitMessage([])
        for first_member in members:
            message.paths.append(f"{location}/part-{uuid.uuid4().hex}.warc.gz.open")
            with file_system.open_output_stream(
                message.paths[-1], compression=None, buffer_size=1 << 20
            ) as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    if stream.tell() >= self._file_bytes:
                        break
        return message

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, _ = resolve_filesystem(self._path)
        for staged_path in chain.from_iterable(message.paths for message in messages):
            file_system.move(staged_path, staged_path.removesuffix(".open"))

    def _member(self, row: Mapping) -> bytes:
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        headers.update(row.get("headers") or ())
        block = row.get("payload") or b""
        if row.get("http_status") is not None:
            headers["Content-Type"] = "application/http; msgtype=response"
            block = (
                encode_header_block(
                    f"HTTP/1.1 {row['http_status']} ",
                    dict(row.get("http_headers") or ()),
                )
                + block
            )
        return encode_record(headers, block, self._compression_level)


class WarcDataSource(ds.DataSource):
    """WARC data source. Reads require `spark.sql.python.filterPushdown.enabled`. Writes are append-only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)
