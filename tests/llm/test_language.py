"""Test language identification on held-out documents and edge cases."""

import zlib

import numpy as np

from tests.llm.support import documents, write_tables
from tests.support import collect_sorted_rows
from wardscore.llm.language import identify_language, learn_prototypes, profiles
from wardscore.llm.queries import language_predictions, read_table
from wardscore.operators.frames import from_rows

ENGLISH = "the weather in the north is rather nice"
GREEK = "ο καιρός στον βορρά είναι καλός"


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = (
        language_predictions(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.97


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(20) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    rows = [
        (doc_id, GREEK, "el") if doc_id in held_out_ids else (doc_id, ENGLISH, "en")
        for doc_id in range(20)
    ]
    assert held_out_ids
    assert set(
        collect_sorted_rows(
            language_predictions(spark, write_tables(tmp_path, documents=rows)),
            "lang_pred",
        )
    ) == {("en",)}


def test_profile_sums_trigrams_and_is_sensitive_to_character_order():
    abc, cba, combined, uppercase, single_char = profiles(
        ["abc", "cba", "abc, cba", "ABC!", "a"]
    )
    assert np.array_equal(abc + cba, combined)
    assert np.array_equal(abc, uppercase)
    assert set(single_char) == {-1, 1}
    assert abs(abc @ cba) < 0.1 * (abc @ abc)


def test_identify_language_handles_edge_cases(spark):
    training_rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en-twin"),
        (GREEK, "el"),
        ("zzz", None),
        (None, "xx"),
        ("12", "yy"),
    ]
    prototypes = learn_prototypes(
        from_rows(spark, training_rows, "text string, lang string")
    )
    assert prototypes.languages == ("el", "en", "en-twin")
    english_then_greek = f"{ENGLISH} " * 5_000 + f"{GREEK} " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, english_then_greek),
        (5, ENGLISH),
        (5, ENGLISH),
        (None, GREEK),
    ]
    predictions = collect_sorted_rows(
        identify_language(
            documents(spark, rows, "lang_pred", "score", "lang"), prototypes
        )
    )
    assert [row[1] for row in predictions] == [
        "und",
        "und",
        "und",
        "el",
        "en",
        "en",
        "el",
    ]
    assert [row[2] for row in predictions if row[0] != 4] == [0, 0, 0, 1, 1, 1]


def test_language_is_undetermined_without_labels(spark, tmp_path):
    assert language_predictions(spark, write_tables(tmp_path)).collect() == []
    unlabeled_dir = write_tables(tmp_path, documents=[(1, ENGLISH)])
    assert collect_sorted_rows(
        language_predictions(spark, unlabeled_dir), "lang_pred", "score"
    ) == [("und", 0)]
