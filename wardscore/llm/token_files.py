"""Read and write token IDs as compressed binary shards.

An output directory contains `part-*.rans` shards, whose names sort in document order, and a Parquet
`manifest` table that lists them and is committed only after all are complete. Shard layout (little-endian):

    magic, then document, frequency table entry and block counts        8 bytes, 3 x uint32
    per document: document ID, non-null flag, token count               int64, uint8, uint32
    frequency table shared by all blocks: token IDs, then frequencies   uint32 each
    per block: a `rans.CHECKPOINT_DTYPE` record
    CRC-32 of all the above                                             uint32
    encoded words of all blocks                                         uint32 each
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscore.errors import WardscoreError
from wardscore.llm import rans
from wardscore.llm.batches import iter_chunks, lengths_to_offsets, slice_bytes
from wardscore.llm.storage import resolve_filesystem
from wardscore.llm.tokenizing import CachingEncoder, worker_encoder
from wardscore.shipping import ship_package
from wardscore.sources import files

# A shard is flushed once it reaches this many token IDs, which bounds the encoding task's memory usage.
IDS_PER_SHARD = 4 << 20

_MAGIC = b"RANSIDS1"
_HEADER_STRUCT = struct.Struct("<8sIII")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])


def shard_bytes(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize document metadata and token IDs into the shard file format."""
    table = rans.FrequencyTable.of(ids)
    checkpoints, words = rans.encode(ids, table)
    header = _HEADER_STRUCT.pack(
        _MAGIC, len(documents), len(table.ids), len(checkpoints)
    )
    header += b"".join(
        section.tobytes()
        for section in (documents, table.ids, table.frequencies, checkpoints)
    )
    return header + zlib.crc32(header).to_bytes(4, "little") + words.tobytes()


class ShardReader:
    """Random-access reader for the token IDs in an open shard file. Raises `CorruptTokensError` on corrupt data."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, os.SEEK_END)
        magic, n_documents, n_entries, n_blocks = _HEADER_STRUCT.unpack(
            self._read(0, _HEADER_STRUCT.size)
        )
        sections = [
            (DOCUMENT_DTYPE, n_documents),
            ("<u4", n_entries),
            ("<u4", n_entries),
            (rans.CHECKPOINT_DTYPE, n_blocks),
        ]
        *starts, end = _HEADER_STRUCT.size + lengths_to_offsets(
            [np.dtype(dtype).itemsize * count for dtype, count in sections]
        )
        header = self._read(0, end + 4)
        if magic != _MAGIC or zlib.crc32(header[:-4]) != int.from_bytes(
            header[-4:], "little"
        ):
            raise rans.CorruptTokensError("a shard's header is damaged")
        self.documents, ids, frequencies, self._checkpoints = (
            np.frombuffer(header, dtype, count, start)
            for (dtype, count), start in zip(sections, starts, strict=True)
        )
        self._table = rans.FrequencyTable(ids, frequencies)
        self._block_starts = len(header) + 4 * lengths_to_offsets(
            self._checkpoints["n_words"]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions [`start`, `stop`), reading only the blocks that contain them."""
        first_block = start // rans.BLOCK_IDS
        end_block = -(-stop // rans.BLOCK_IDS)
        words = np.frombuffer(
            self._read(self._block_starts[first_block], self._block_starts[end_block]),
            "<u4",
        )
        ids = rans.decode(self._checkpoints[first_block:end_block], words, self._table)
        return ids[
            start - first_block * rans.BLOCK_IDS : stop - first_block * rans.BLOCK_IDS
        ]

    def _read(self, start: int, stop: int) -> bytes:
        if stop > self._size:
            raise rans.CorruptTokensError("a shard is cut short")
        self._file.seek(start)
        return self._file.read(stop - start)


def _encode_chunk(
    chunk: pa.RecordBatch, encoder: CachingEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = encoder.encode(chunk["text"])
    # Release the encoder's working memory, which Arrow's pool would otherwise retain while NumPy allocates more.
    pa.default_memory_pool().release_unused()
    documents = np.empty(len(chunk), DOCUMENT_DTYPE)
    documents["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = chunk["doc_id"].is_valid().to_numpy(False)
    documents["n_ids"] = np.diff(offsets) + 1
    return documents, np.insert(ids, offsets[1:], end_id)


def _group_into_shards(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], shard_ids: int
) -> Iterator[list[np.ndarray]]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(ids) for _, ids in buffer) >= shard_ids:
            shard, buffer = [
                np.concatenate(column) for column in zip(*buffer, strict=True)
            ], []
            yield shard
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _write_atomically(folder: str, name: str, content: bytes) -> None:
    """Write to a temporary file, then rename it. Task retries are idempotent: same bytes, same file name."""
    file_system, resolved_path = resolve_filesystem(folder)
    temp_path = f"{resolved_path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{resolved_path}/{name}")


def stored_order() -> list[Column]:
    """Return sort keys that restore write order. The table must be read directly from one sorted write's files."""
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-([0-9]+)[^/]*$", 1
    ).try_cast("long")
    return [
        part_number,
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    order: Sequence[Column] | None = None,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each text in full, append `end_id`, and write shards to a new `folder`, in `doc_id` order by default.

    Null or empty text produces only `end_id`. All rows are written, including duplicates. Null document IDs
    sort first, and ties are broken by a hash of the text. Other columns are ignored, and empty input produces
    an empty manifest. The corpus is range-partitioned in one shuffle, and each task encodes its own shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise WardscoreError(f"{folder} exists already")
    ship_package(spark)
    file_system, resolved_path = resolve_filesystem(tokenizer_file)
    with file_system.open_input_stream(resolved_path) as stream:
        tokenizer_broadcast = spark.sparkContext.broadcast(stream.read().decode())
    files.ensure_folder(spark, folder)
    folder = files.to_absolute_path(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task per core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = worker_encoder(tokenizer_broadcast.value)
        encoded = (
            _encode_chunk(chunk, encoder, end_id)
            for batch in batches
            for chunk in iter_chunks(batch, "text", shard_ids)
        )
        for shard_index, (documents, ids) in enumerate(
            _group_into_shards(encoded, shard_ids)
        ):
            name = f"part-{TaskContext.get().partitionId():08d}-{shard_index:06d}.rans"
            _write_atomically(folder, name, shard_bytes(documents, ids))
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_documents": [len(documents)],
                    "n_tokens": [len(ids)],
                }
            )

    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    sort_keys = {
        f"key_{index}": key
        for index, key in enumerate([*(order or [doc_id]), F.xxhash64(text)])
    }
    keyed_docs = docs.select(
        doc_id, text, *(key.alias(name) for name, key in sort_keys.items())
    )
    manifest = (
        keyed_docs.orderBy(*sort_keys)
        .drop(*sort_keys)
        .mapInArrow(write_shards, "name string, n_documents long, n_tokens long")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
    ship_package(spark)
    folder = files.to_absolute_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, resolved_path = resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(
                f"{resolved_path}/{entry['name']}"
            ) as file:
                shard = ShardReader(file)
                offsets = lengths_to_offsets(shard.documents["n_ids"])
                ids = shard.ids(0, entry["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    shard.documents["doc_id"].copy(), mask=~shard.documents["has_id"]
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": slice_bytes(ids, 4 * offsets).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    # The unpartitioned window is cheap because the manifest has only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")
    shards = spark.read.parquet(f"{folder}/manifest").withColumn("start", start)
    repartitioned = shards.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
