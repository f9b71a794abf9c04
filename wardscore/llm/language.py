"""Language identification with hyperdimensional profiles.

Every letter has a fixed random bipolar (+1/-1) vector. A trigram's vector is the element-wise product of
its letters' vectors, each rotated by its position, and a text's profile is the sum of its trigram vectors.
Vectors are derived from code points, so no alphabet is stored and any script can be learned.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.errors import WardscoreError
from wardscore.llm.batches import (
    iter_chunks,
    select_id_and_text,
    map_chunks,
    to_python_strings,
)
from wardscore.llm.words import random_bits
from wardscore.shipping import ship_package

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are collected and broadcast, so label columns with higher cardinality are rejected.
MAX_LANGUAGES = 2000

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_PRODUCT = 512
# Keep chunks small, because each one builds a dense text-by-trigram count matrix.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Prototypes:
    """The learned languages in sorted order, and their L2-normalized profiles."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-packed trigram centered on each letter, and its text index. Non-letters are encoded as 0."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    unique_codes = np.flatnonzero(np.bincount(code_points))
    lowercase_lookup = np.zeros(unique_codes[-1] + 1, np.int64)
    lowercase_lookup[unique_codes] = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, unique_codes)
    ]
    letters = lowercase_lookup[code_points]
    packed = (
        (letters[:-2] << 2 * _CODE_POINT_BITS)
        | (letters[1:-1] << _CODE_POINT_BITS)
        | letters[2:]
    )
    text_indices = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])[
        :-1
    ]
    is_letter = letters[1:-1] != 0
    return packed[is_letter], text_indices[is_letter]


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, using 1 for -1 and 0 for +1 so that multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64)
    trigram_bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        letters, letter_indices = np.unique(code_points, return_inverse=True)
        vectors = (
            random_bits(letters[:, None] * len(lanes) + lanes)
            .astype("<u8")
            .view(np.uint8)
        )
        trigram_bits ^= np.roll(vectors, position, axis=1)[letter_indices]
    return np.unpackbits(trigram_bits, axis=1)


def profiles(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """Return one profile per text. Each distinct trigram is encoded once and weighted by its count."""
    packed, text_indices = _extract_trigrams(texts)
    encoded = pa.array(packed).dictionary_encode()
    trigrams = encoded.dictionary.to_numpy()
    shape = (len(texts), len(encoded.dictionary))
    counts = np.bincount(
        text_indices * shape[1] + encoded.indices.to_numpy(),
        minlength=shape[0] * shape[1],
    ).reshape(shape)
    negative_counts = np.zeros((len(texts), dimensions))
    for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
        block = slice(start, start + _TRIGRAMS_PER_PRODUCT)
        negative_counts += counts[:, block].astype(np.float32) @ _encode_trigrams(
            trigrams[block], dimensions
        ).astype(np.float32)
    return counts.sum(axis=1, keepdims=True) - 2 * negative_counts


def learn_prototypes(
    labeled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> Prototypes:
    """Learn one prototype per `lang` by summing the profiles of its texts.

    Rows with a null label or no letters contribute nothing; duplicate rows count every time.
    Each task pre-aggregates its own rows, so a dominant language does not cause data skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    training_df = labeled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna(subset="lang")
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise WardscoreError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions))
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in iter_chunks(
                    batch.filter(pc.equal(batch["lang"], language))
                ):
                    sums[language.as_py()] += profiles(
                        [" ".join(to_python_strings(chunk["text"]))], dimensions
                    )[0]
        for language, vector in sums.items():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "dimension": range(dimensions),
                    "value": vector,
                }
            )

    ship_package(labeled_docs.sparkSession)
    partial_sums = training_df.mapInArrow(
        aggregate_partition, "lang string, dimension long, value double"
    )
    totals = (
        partial_sums.groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    vectors = totals["value"].to_numpy().reshape(-1, dimensions)
    norms = np.linalg.norm(vectors, axis=1)
    nonzero_indices = np.flatnonzero(norms)
    languages = totals["lang"].take(nonzero_indices * dimensions).to_pylist()
    return Prototypes(
        tuple(languages), vectors[nonzero_indices] / norms[nonzero_indices, None]
    )


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict each document's language from its full text, returning `doc_id`, `lang_pred` and `score`.

    `score` is the cosine similarity to the nearest prototype, clipped to [0, 1]. Only `text` is used.
    The result is 'und' with score 0 if the text is null or has no letters, or if no language was learned.
    Ties resolve to the first language. Duplicate rows are preserved, and empty input returns no rows.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)

    def predict(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        languages = broadcast_prototypes.value.languages
        vectors = broadcast_prototypes.value.vectors
        labels = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        if languages:
            doc_profiles = profiles(to_python_strings(chunk["text"]), vectors.shape[1])
            norms = np.linalg.norm(doc_profiles, axis=1)
            has_letters = norms > 0
            similarities = (
                doc_profiles[has_letters] @ vectors.T / norms[has_letters, None]
            )
            labels[has_letters] = np.array(languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1).round(9)
        return {"lang_pred": labels, "score": scores}

    schema = "lang_pred string, score double"
    return map_chunks(
        select_id_and_text(docs),
        predict,
        schema,
        keep=["doc_id"],
        chunk_bytes=_CHUNK_BYTES,
    )
