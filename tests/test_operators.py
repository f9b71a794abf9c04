"""Tests for the generic DataFrame operators, using hand-computed and brute-force expected results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardscore.errors import DuplicateKeyError, SchemaMismatchError, TooManyRowsError
from wardscore.operators.frames import (
    collect_bounded,
    conform_to_schema,
    from_rows,
    normalize_column_names,
)
from wardscore.operators.history import (
    change_counts,
    diff,
    validity_intervals,
    with_next_match,
)
from wardscore.operators.latest import latest_per_key
from wardscore.operators.layout import interleave_bits, z_order_key
from wardscore.operators.merge import require_unique
from wardscore.operators.ranking import with_percentile, with_midrank_fraction


def test_normalize_column_names_rejects_collisions(spark):
    assert normalize_column_names(spark.range(1).toDF("City/Town")).columns == [
        "city_town"
    ]
    with pytest.raises(SchemaMismatchError, match="city_town"):
        normalize_column_names(
            spark.range(1).select("id", "id").toDF("City/Town", "city-town")
        )


def test_conform_fills_missing_columns_with_typed_nulls(spark):
    conformed = conform_to_schema(
        spark.range(1).withColumn("extra", F.lit(1)),
        {"rate": "decimal(6,4)", "id": "int"},
    )
    assert conformed.dtypes == [("rate", "decimal(6,4)"), ("id", "int")]
    assert collect_sorted_rows(conformed) == [(None, 0)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_breaks_ties_by_remaining_columns_nulls_last(spark, partitions):
    rows = [("a", "z", 1), ("a", None, 2), ("a", "B", 2), ("a", "b", 2)]
    rows += [("b", "old", 1), ("b", None, 2), (None, "x", 1)]
    df = from_rows(spark, rows * 2, "key string, value string, time int").repartition(
        partitions
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["time"])) == [
        ("a", "b", 2),
        ("b", None, 2),
        (None, "x", 1),
    ]


@pytest.mark.parametrize(
    ("values", "options", "expected"),
    [
        ([1, 3, 3, 5, None], {}, [0, 25, 25, 75, 100]),
        ([1, 3, 3, 5, None], {"nulls": "exclude"}, [0, 100 / 3, 100 / 3, 100, None]),
        ([10, 15, 20], {"descending": True}, [100, 50, 0]),
        ([4], {}, [0]),
        ([None, None], {}, [0, 0]),
    ],
)
def test_percentiles_for_small_group(spark, values, options, expected):
    df = from_rows(spark, [(None, value) for value in values], "peer string, value int")
    ranked = with_percentile(df, ["peer"], "value", **options)
    assert collect_sorted_rows(ranked, "value", "percentile") == list(
        zip(values, expected, strict=True)
    )


def test_percentiles_equal_percent_rank_on_skewed_groups(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + ["b", None]), rng.choice([None, *range(30)]))
        for _ in range(2000)
    ]
    window_percentile = (
        F.percent_rank().over(
            Window.partitionBy("peer").orderBy(F.asc_nulls_last("value"))
        )
        * 100
    )
    ranked = with_percentile(
        from_rows(spark, rows, "peer string, value int"), ["peer"], "value"
    )
    pairs = ranked.select("percentile", window_percentile).collect()
    assert len(pairs) == len(rows)
    assert [actual for actual, _ in pairs] == pytest.approx(
        [expected for _, expected in pairs]
    )


def test_midrank_fraction_counts_ties_as_half(spark):
    df = from_rows(
        spark, [("g", value) for value in (1, 3, 3, 5, None)], "peer string, value int"
    )
    assert collect_sorted_rows(
        with_midrank_fraction(df, ["peer"], "value"), "share"
    ) == [(0.125,), (0.5,), (0.5,), (0.875,), (None,)]


def test_require_unique_ignores_keys_containing_nulls(spark):
    require_unique(
        from_rows(spark, [(1, None), (1, None), (1, 2)], "a int, b int"), ["a", "b"]
    )
    with pytest.raises(DuplicateKeyError):
        require_unique(from_rows(spark, [(1, 2), (1, 2)], "a int, b int"), ["a", "b"])


def test_diff_uses_null_safe_comparison(spark):
    schema = "key int, b string, a string"
    old = from_rows(spark, [(1, None, "x"), (2, "x", None), (3, "x", "x")], schema)
    new = from_rows(spark, [(1, None, "x"), (2, "X", ""), (4, None, None)], schema)
    changes = collect_sorted_rows(
        diff(old, new, ["key"], ["b", "a"]), "key", "change", "changed_columns"
    )
    assert changes == [(2, "update", "a,b"), (3, "delete", None), (4, "insert", None)]


def test_reverting_to_earlier_value_opens_new_validity_interval(spark):
    rows = [
        ("k", time, value) for time, value in enumerate([None, None, "a", "a", None])
    ]
    df = from_rows(spark, rows, "key string, t int, v string")
    intervals = collect_sorted_rows(
        validity_intervals(df, ["key"], "t", ["v"], F.lit(0)),
        "version",
        "v",
        "valid_from",
        "valid_to",
    )
    assert intervals == [(1, None, 0, 2), (2, "a", 2, 4), (3, None, 4, None)]


@pytest.mark.parametrize("chunk_length", [1, 4, 1000])
def test_changes_are_tracked_across_chunks(spark, chunk_length):
    rng = random.Random(2)
    timelines = {
        key: rng.choices(["a", "b", None], [8, 1, 1], k=90) for key in ("k", None)
    } | {"same": ["a"] * 9}
    rows = [
        (key, time, value)
        for key, values in timelines.items()
        for time, value in enumerate(values)
    ]
    intervals, counts = set(), set()
    for key, values in timelines.items():
        changes = [
            time for time in range(1, len(values)) if values[time] != values[time - 1]
        ]
        spans = zip([0, *changes], [*changes, None], strict=True)
        intervals |= {
            (key, values[start], version, start, end)
            for version, (start, end) in enumerate(spans, 1)
        }
        counts.add(
            (
                key,
                len(values),
                (values[0],),
                (values[-1],),
                len(changes),
                max(changes, default=None),
            )
        )

    df = from_rows(spark, rows, "key string, t int, v string")
    chunk = F.floor(F.col("t") / chunk_length)
    for operator, expected in [
        (validity_intervals, intervals),
        (change_counts, counts),
    ]:
        actual = operator(df, ["key"], "t", ["v"], chunk).drop("t").collect()
        assert (set(actual), len(actual)) == (expected, len(expected))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "batches", max_rows=5)) == 5
    with pytest.raises(TooManyRowsError, match="more than 4 batches"):
        collect_bounded(spark.range(5), "batches", max_rows=4)


def test_next_match_is_found_across_chunks(spark):
    rng = random.Random(1)
    rows = [
        (key, step, rng.random() < 0.05) for key in ("a", None) for step in range(200)
    ]
    df = from_rows(spark, rows, "key string, step int, hit boolean")
    actual = with_next_match(
        df, ["key"], "step", F.col("hit"), F.floor(F.col("step") / 7), "next"
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        matching_steps = [
            step
            for key, step, hit in rows
            if key == row.key and hit and step >= row.step
        ]
        assert row.next == min(matching_steps, default=None)


def test_interleave_bits_treats_first_column_as_most_significant(spark):
    assert (
        spark.range(1)
        .select(interleave_bits([F.lit(0b110), F.lit(0b011)], 3))
        .first()[0]
        == 0b10_11_01
    )


def test_z_order_keeps_quadrants_contiguous(spark):
    grid = from_rows(
        spark,
        [(x**3, f"{y:06d}") for x in range(16) for y in range(16)],
        "x int, y string",
    )
    ordered = grid.orderBy(z_order_key(grid, ["x", "y"])).collect()
    quadrants = [(row.x >= 8**3, row.y >= "000008") for row in ordered]
    assert quadrants == sorted(quadrants)
