"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.operators.frames import from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ONE, two;\x00three",
    "ÉCOLE\xa0école 日本語 🙂",
    "x" * 70_000,
    "12 34",
]

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text in which every fifth word is a stop word, so it passes the quality rules."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("bcdfgklmnprsaeiou", k=rng.randint(4, 11)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if n % 5 == 4 else word
        for n, word in enumerate(words)
    )


def replace_words(text: str, *indices: int, mark: str = "x") -> str:
    """Return the text with `mark` appended to the words at `indices`."""
    return " ".join(
        word + mark if index in indices else word
        for index, word in enumerate(text.split(" "))
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = spaced_words(lowered(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    neighbors, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return component_ids


def brute_force_components(shingle_sets: Mapping, threshold: Fraction) -> dict:
    pairs = combinations([key for key in shingle_sets if shingle_sets[key]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    return reference_components(shingle_sets, edges)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding `extra_columns` that each hold their own name."""
    df = from_rows(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in extra_columns})


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write Parquet inputs and return their directory. Missing trailing fields are null; omitted tables are empty."""
    for name, schema in _SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def query_duckdb(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in _SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [f"{data_dir}/{name}.parquet"],
        )
    return connection.sql(statement)
