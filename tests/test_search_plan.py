"""Tests for column pruning in the ranking step of the profile search."""

import re

from tests.support import collect_sorted_rows
from wardscore.models import search
from wardscore.operators.frames import from_rows
from wardscore.queries.views import Views
from wardscore.sources.inputs import QUESTIONS_SCHEMA


def test_search_ranking_excludes_text_columns(spark, lake, small_dir, capsys):
    index = search.build_index(
        lake, Views(spark, small_dir).stored_scorecard(keep=search.EXTRA_COLUMNS)
    )
    questions = [
        (1, "the cleanest hospitals"),
        (1, "the cleanest hospitals"),
        (None, "the worst rating"),
    ]
    results_df = search.search_hospitals(
        index, from_rows(spark, questions, QUESTIONS_SCHEMA), k=4
    )
    results_df.explain("formatted")
    window_inputs = re.findall(
        r"\) WindowGroupLimit\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert window_inputs
    assert not re.findall("profile#|question#|hospital_name#", "".join(window_inputs))
    actual = collect_sorted_rows(
        results_df, "question_id", "question", "hospital_id", "profile"
    )
    assert [row[:2] for row in actual] == [questions[0]] * 4 + [questions[2]] * 4
    assert {row[2:] for row in actual} <= set(
        collect_sorted_rows(index.profiles, "hospital_id", "profile")
    )
