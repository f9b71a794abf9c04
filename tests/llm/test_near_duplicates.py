"""Test near-duplicate detection and its individual steps against brute-force pairwise comparison."""

import random
from fractions import Fraction

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
    shingles,
    reference_components,
)
from tests.support import assert_matches, collect_sorted_rows
from wardscore.llm.components import connected_components
from wardscore.llm.definitions import NEAR_DUPLICATE_COMPONENTS
from wardscore.llm.linking import SimilarityLinker
from wardscore.llm.near_duplicates import (
    NEAR_DUPLICATE_SIMILARITY,
    TensoredBands,
    drop_near_duplicates,
    find_near_duplicates,
)
from wardscore.llm.queries import near_duplicate_components
from wardscore.llm.similarity import SimilarityConfig
from wardscore.operators.frames import from_rows
from wardscore.scratch import workspace


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches(
        near_duplicate_components(spark, sample_dir),
        query_duckdb(sample_dir, NEAR_DUPLICATE_COMPONENTS),
    )


def test_components_match_brute_force_on_skewed_buckets_chains_and_borderline_pairs(
    spark,
):
    rng = random.Random(0)
    base = generate_text("base", 120)
    passage = generate_text("passage", 100)
    variants = [
        replace_words(base, *rng.sample(range(120), 1 + n % 3), mark=rng.choice("xy"))
        for n in range(120)
    ]
    chain = [
        replace_words(generate_text("chain", 100), *range(0, 7 * n, 7))
        for n in range(14)
    ]
    shared_prefix_texts = [
        f"{passage} {replace_words(generate_text(n // 2, 25), 12 * (n % 2))}"
        for n in range(60)
    ]
    borderline_texts = [
        generate_text("a", 104),
        generate_text("a", 89),
        generate_text("b", 104),
        generate_text("b", 88),
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *borderline_texts,
        *EDGE_CASE_TEXTS * 2,
        "one",
        *[base.upper()] * 90,
    ]
    texts += [
        generate_text("long", 40_000),
        replace_words(generate_text("long", 40_000), *range(39_000, 40_000)),
    ]
    rng.shuffle(texts)

    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = brute_force_components(shingle_sets, NEAR_DUPLICATE_SIMILARITY.threshold)
    components_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(NEAR_DUPLICATE_SIMILARITY.threshold, block=16),
    )
    assert collect_sorted_rows(components_df) == [
        (key, len(shingle_sets[key]), expected[key], expected[key] == key)
        for key in shingle_sets
    ]


def test_finds_links_despite_bitmap_false_positives(spark):
    """All-zero bitmaps make every pair a candidate, so most initial candidates fail verification on the full sets."""
    shingle_sets = {
        node: {node // 2 * 100 + element for element in range(9)} | {-node}
        for node in range(1, 12)
    }
    rows = [
        (node, len(elements), sorted(elements), bytes(8))
        for node, elements in shingle_sets.items()
    ]
    shingles_df = from_rows(
        spark, rows, "node long, size long, shingles array<long>, bitmap binary"
    )
    bucket_df = from_rows(
        spark,
        [(0, node, 1) for node in shingle_sets],
        "key long, node long, pivot long",
    )
    with workspace(spark) as store:
        components_df = SimilarityLinker(
            shingles_df, Fraction(4, 5), 100, store
        ).components(bucket_df)
        assert collect_sorted_rows(components_df) == [
            (node, node - 1) for node in (3, 5, 7, 9, 11)
        ]


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-20, 20), 40)
    sparse_nodes = range(100, 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, node) for node in range(50, 99)),
        (300, 300),
    ]
    edges += [tuple(rng.sample(sparse_nodes, 2)) for _ in range(50)]
    rng.shuffle(edges)
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark) as store:
        edges_df = store(
            from_rows(spark, edges, "node long, parent long").repartition(6)
        )
        actual = collect_sorted_rows(
            connected_components(edges_df, store, links_per_task=20)
        )
    assert actual == sorted(
        edge for edge in component_ids.items() if edge[0] != edge[1]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    conflicting_columns = ("kept", "row", "repeat")
    expected_rows = [
        (1, text),
        (3, None),
        (4, None),
        (5, "one"),
        (5, "other"),
        (None, text),
    ]
    docs = documents(
        spark,
        [*expected_rows, (1, text), (2, replace_words(text, 9)), (6, "ONE")],
        *conflicting_columns,
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, *conflicting_columns) for row in expected_rows
    ]


def test_tuned_bands_reuse_minhashes_across_lsh_tables():
    bands = TensoredBands.tuned(NEAR_DUPLICATE_SIMILARITY)
    assert (bands.count * bands.rows, bands.count * (bands.count - 1) // 2) == (54, 153)
    assert (
        bands.miss_rate(0.85)
        < 2e-6
        < TensoredBands(bands.count - 1, bands.rows).miss_rate(0.85)
    )
    assert bands.miss_rate(0.1) > 0.999
