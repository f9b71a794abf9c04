"""Test curriculum mixing against a reference budget redistribution and the integral of the schedule."""

import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, spaced_words, write_tables
from tests.support import collect_sorted_rows
from wardscore.llm.mixing import (
    MixBudget,
    mix_documents,
    plan_mix,
    round_robin_schedule,
    word_count,
)
from wardscore.llm.queries import curriculum_mix
from wardscore.operators.frames import from_rows
from wardscore.session import session_setting


def make_schedule(spark, **curves):
    return from_rows(spark, curves.items(), "source string, weights array<double>")


def reference_targets(sizes):
    weights, targets = [(3, 1, 2)[rank % 3] for rank in range(len(sizes))], {}
    while True:
        uncapped = [rank for rank in range(len(sizes)) if rank not in targets]
        scale = (1.5 * sum(sizes) - sum(targets.values())) / sum(
            weights[rank] for rank in uncapped
        )
        capped = {
            rank: 2 * sizes[rank]
            for rank in uncapped
            if weights[rank] * scale > 2 * sizes[rank]
        }
        if not capped:
            return [
                targets.get(rank, weight * scale) for rank, weight in enumerate(weights)
            ]
        targets |= capped


def test_sources_reach_redistributed_targets_with_whole_documents(
    spark, tmp_path, plan_of
):
    counts = {"": 0, "B": 300, "a": 90, "b": 5, "é": 60, None: 200}
    rows = [
        (generate_text((source, n), 1 + n % 40), None, source)
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [(text, None, "B") for text in EDGE_CASE_TEXTS] + [(None, None, "")]
    data_dir = write_tables(
        tmp_path, documents=[(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    result = curriculum_mix(spark, data_dir)
    assert not re.findall("Python|Arrow|Pandas|Cartesian", plan_of(result))

    mix = sorted(result.collect())
    assert [row.size for row in mix] == [len(spaced_words(text)) for text, *_ in rows]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    groups = [[row for row in mix if row.source == source] for source in counts]
    sizes = [sum(row.size for row in group) for group in groups]
    for group, size, target in zip(
        groups, sizes, reference_targets(sizes), strict=True
    ):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
    assert sorted(curriculum_mix(spark, data_dir).collect()) == mix


def test_training_order_follows_integral_of_weight_curves(spark):
    source = F.element_at(
        F.lit(["fades", "rises", "late", "unlisted"]), (F.col("id") % 4 + 1).cast("int")
    )
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.lit(7).alias("position")
    )
    schedule = make_schedule(
        spark, fades=[2.0, 0.0], rises=[0.0, 2.0], late=[0.0, 0.0, 4.0]
    )
    mixed = mix_documents(
        docs.repartition(3), schedule, F.lit(10), MixBudget(share=0.75, max_epochs=1)
    ).toPandas()
    assert list(mixed.columns) == docs.columns
    assert mixed.doc_id.is_unique
    assert len(mixed) == 3000
    for progress in np.linspace(0.1, 1, 10):
        integrals = {
            "fades": 2 * progress - progress**2,
            "rises": progress**2,
            "late": max(2 * progress - 1, 0) ** 2,
        }
        prefix = mixed.source[: round(1000 * sum(integrals.values()))]
        assert all(
            abs((prefix == name).sum() - 1000 * share) <= 2
            for name, share in integrals.items()
        )


def test_duplicate_rows_and_null_ids_count_as_separate_documents(spark):
    rows = [
        (1, "a b", "s", 0, 0),
        (1, "a b", "s", 0, 0),
        (None, generate_text(0, 50_000), None, 0, 0),
        (2, None, "s", 0, 0),
    ]
    docs = from_rows(
        spark, rows, "doc_id long, text string, source string, size int, row int"
    )
    mixed = mix_documents(
        docs, round_robin_schedule(docs), word_count(), MixBudget(share=2)
    )
    assert collect_sorted_rows(mixed) == [rows[0]] * 4 + [rows[2]] * 2


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert curriculum_mix(spark, write_tables(tmp_path)).collect() == []


def test_rejects_negative_weight(spark):
    docs = from_rows(spark, [(1, "web")], "doc_id long, source string")
    with pytest.raises(PySparkException, match="at least 0"):
        plan_mix(docs, make_schedule(spark, web=[1.0, -1.0]), F.lit(1)).collect()


def test_report_steps_follow_training_order(spark, tmp_path):
    rows = [
        (n % 290, generate_text(n % 290, n % 29), None, "abc"[n % 290 % 3])
        for n in range(300)
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        report = curriculum_mix(spark, write_tables(tmp_path, documents=rows)).collect()
    assert len(report) == len(rows)
    assert all((row.first_step is None) == (row.taken == 0) for row in report)
    sampled_rows = [row for row in report if row.taken]
    occurrences = {
        (row[f"{end}_step"], row[f"{end}_position"])
        for row in sampled_rows
        for end in ("first", "last")
    }
    steps, positions = zip(*sorted(occurrences), strict=True)
    assert list(steps) == list(
        range(sum(row.taken // row.size for row in sampled_rows))
    )
    assert list(positions) == sorted(positions)
