"""Tests for models against brute-force references and on held-out hospitals."""

from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_sorted_rows
from wardscore.jobs.run import Run
from wardscore.models import forecast, risk, search, tracking
from wardscore.models.questions import parse_question
from wardscore.operators import neighbors
from wardscore.operators.clustering import k_means
from wardscore.operators.frames import from_rows
from wardscore.plans import scorecard, silver
from wardscore.queries.definitions import load_definition
from wardscore.queries.views import Views
from wardscore.scratch import materialize

RUN = Run.at(datetime(2024, 9, 1))
POINTS_SCHEMA = "id string, vector array<double>"


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return materialize(
        risk.examples(
            silver.build_curated_tables(Views(spark, sample_dir).raw_tables())
        ),
        "examples",
    )


@pytest.fixture(scope="module")
def wide(spark, sample_dir):
    return Views(spark, sample_dir).stored_scorecard(keep=search.EXTRA_COLUMNS)


@pytest.fixture(scope="module")
def profiles(sample_dir):
    return (
        connect_duckdb(sample_dir)
        .sql(load_definition("quality_profiles"))
        .df()
        .set_index("hospital_id")
        .sort_index()
    )


def area_under_curve(scored_pdf: pd.DataFrame) -> float:
    margins = np.subtract.outer(
        scored_pdf.risk[scored_pdf.label == 1].to_numpy(),
        scored_pdf.risk[scored_pdf.label == 0].to_numpy(),
    )
    return (np.sign(margins).mean() + 1) / 2


def neighbor_recall(results, ids, vectors, k):
    """Validate each neighbor list and return recall@k: the fraction of neighbors within the true k-th distance."""
    index_by_id, k = {point_id: index for index, point_id in enumerate(ids)}, min(
        k, len(ids) - 1
    )
    results, hits = collect_sorted_rows(results), []
    assert [row[:2] for row in results] == [
        (point_id, rank) for point_id in sorted(ids) for rank in range(1, k + 1)
    ]
    for point_id, rows in groupby(results, key=lambda row: row[0]):
        neighbor_list = [
            (distance, neighbor_id) for _, _, neighbor_id, distance in rows
        ]
        true_distances = np.linalg.norm(
            vectors - vectors[index_by_id[point_id]], axis=1
        )
        assert neighbor_list == sorted(neighbor_list)
        assert len({neighbor_id for _, neighbor_id in neighbor_list} - {point_id}) == k
        assert all(
            abs(distance - true_distances[index_by_id[neighbor_id]]) < 1e-12
            for distance, neighbor_id in neighbor_list
        )
        hits += [
            distance <= np.partition(true_distances, k)[k] + 1e-9
            for distance, _ in neighbor_list
        ]
    return np.mean(hits or [True])


def test_single_class_training_set_predicts_probability_of_one_half(lake, examples):
    scored_df = risk.train_and_score(
        lake, examples.where("split <> 'train' OR label = 1"), RUN
    )
    assert collect_sorted_rows(scored_df.select("risk").distinct()) == [(0.5,)]


def test_model_trained_on_all_null_features_scores_every_row(examples):
    null_features_df = examples.withColumns(
        {name: F.lit(None).cast("double") for name in risk.NUMERIC_FEATURES}
    )
    model = risk.fit(
        null_features_df.where("split = 'train'").withColumn(
            "hospital_type", F.lit("seen")
        ),
        max_depth=2,
    )
    assert (
        risk.with_risk(examples, model).where("risk BETWEEN 0 AND 1").count()
        == examples.count()
    )


def test_tuning_tracks_every_trial_and_saves_best_model(lake, examples):
    trials_pdf = risk.tune_max_depth(lake, examples, RUN).toPandas()
    train_pdf = examples.where("split = 'train'").toPandas()
    folds = train_pdf.groupby(
        train_pdf.hospital_id.map(lambda hospital_id: ord(hospital_id[-1]) % 3)
    ).label
    assert list(trials_pdf.n_valid) == list(folds.size()) * 3
    assert list(trials_pdf.n_positive) == list(folds.sum()) * 3
    assert set(trials_pdf.n_train + trials_pdf.n_valid) == {len(train_pdf)}

    mean_auc = trials_pdf.groupby("max_depth").auc.mean()
    assert mean_auc.max() > 0.75
    assert list(trials_pdf.max_depth[trials_pdf.is_best]) == [mean_auc.idxmax()] * 3
    model_paths = [
        row.model_path
        for row in tracking.trials_table(lake, risk.TUNING_EXPERIMENT).read().collect()
    ]
    (best_model_path,) = filter(None, model_paths)
    assert len(model_paths) == 10
    assert (
        PipelineModel.load(best_model_path).stages[-1].getMaxDepth()
        == mean_auc.idxmax()
    )


@pytest.mark.parametrize(
    ("hospital_id", "expected"), [("000010", 0.1), ("000011", 0.2)]
)
def test_forecasts_single_series_with_or_without_training_data(
    spark, lake, hospital_id, expected
):
    schema = (
        "hospital_id string, measure_id string, start_date date, "
        "predicted_readmission_rate decimal(5,4), expected_readmission_rate decimal(5,4)"
    )
    rates = {2019: "0.1", 2020: "0.2", 2021: "1.5"}
    rows = [
        (hospital_id, "m", date(year, 1, 1), Decimal(rate), None)
        for year, rate in rates.items()
    ]
    (row,) = forecast.train_and_forecast(
        lake, forecast.build_examples(from_rows(spark, rows, schema)), RUN
    ).collect()
    assert (row.start_date.year, row.forecast_rate) == (2020, pytest.approx(expected))


@pytest.mark.parametrize("n_distinct", [1, 3, 8, 9])
def test_k_means_avoids_empty_clusters_with_many_duplicate_points(spark, n_distinct):
    vectors = [[0.1, 0.1]] * 3000 + [
        [0.1, 0.1 + step * 1e-7] for step in range(1, n_distinct)
    ]
    clustering = k_means(
        from_rows(
            spark, [(str(i), vector) for i, vector in enumerate(vectors)], POINTS_SCHEMA
        ),
        "vector",
        8,
    )
    assignments = clustering.points.select("vector", "cluster").distinct().collect()
    assert len(assignments) == n_distinct
    assert {row.cluster for row in assignments} == set(range(min(n_distinct, 8)))


def test_neighbor_recall_is_high_across_blocks_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.random((4000, 9)), rng.integers(0, 2, (300, 9)), np.full((700, 9), 0.5)]
    )
    ids = [f"{i:04d}" for i in rng.permutation(len(vectors))]
    points_df = from_rows(spark, zip(ids, vectors.tolist(), strict=True), POINTS_SCHEMA)
    assert (
        neighbor_recall(
            neighbors.find_nearest_neighbors(points_df, 5, block_rows=128),
            ids,
            vectors,
            5,
        )
        > 0.9
    )


@pytest.mark.parametrize("n_points", [1_050, 10_500])
def test_candidate_block_size_is_bounded_regardless_of_point_count(n_points):
    sorted_batches = pa.table({"curve": np.repeat([0, 1], n_points)}).to_batches(333)
    blocks = list(neighbors._split_into_blocks(iter(sorted_batches), 100))
    assert sum(map(len, blocks)) == 2 * n_points
    assert all(
        100 <= len(block) < 200 and len(block["curve"].unique()) == 1
        for block in blocks
    )


@pytest.mark.parametrize("n_points", [1, 3])
def test_all_other_points_are_neighbors_when_k_exceeds_point_count(spark, n_points):
    ids = list("abc")[:n_points]
    vectors = np.eye(3)[:n_points]
    points_df = from_rows(spark, zip(ids, vectors.tolist(), strict=True), POINTS_SCHEMA)
    assert (
        neighbor_recall(neighbors.find_nearest_neighbors(points_df, 5), ids, vectors, 5)
        == 1
    )


RATING = "overall_rating"
READMISSION = scorecard.READMISSION_RATE.column
WAIT = scorecard.EMERGENCY_WAIT.column
SEPSIS = scorecard.SEPSIS_CARE.column


@pytest.mark.parametrize(
    ("question", "states", "other_than", "wants_best"),
    [
        (
            "Best heart-attack care in West Virginia?",
            ["WV"],
            [],
            {scorecard.HEART_ATTACK.column: True},
        ),
        ("Who has the longest emergency waits?", [], [], {WAIT: False}),
        ("Lowest readmissions in Ohio", ["OH"], [], {READMISSION: True}),
        ("Lowest rated in Arkansas", ["AR"], [], {RATING: False}),
        ("Worst sepsis care in TX", ["TX"], [], {SEPSIS: False}),
        (
            "SHOW ME THE WORST RATING AND SEPSIS CARE IN IN OR OR",
            ["IN", "OR"],
            [],
            {RATING: False, SEPSIS: False},
        ),
        (
            "Fewest stars but also the fastest emergency room not in VA",
            [],
            ["VA"],
            {RATING: False, WAIT: True},
        ),
        (
            "Highest excess readmissions for heart failure",
            [],
            [],
            {scorecard.HEART_FAILURE.column: False},
        ),
        (
            "Nurses who explain things least clearly",
            [],
            [],
            {scorecard.COMMUNICATION.column: False},
        ),
        (
            "Long-stay hospitals without long waits, except Ohio or Iowa",
            [],
            ["OH", "IA"],
            {WAIT: True},
        ),
        ("Worst hospitals in Kansas City, Missouri", ["MO"], [], {RATING: False}),
        (None, [], [], {}),
    ],
)
def test_parse_question_extracts_states_metrics_and_ranking_directions(
    question, states, other_than, wants_best
):
    parsed = parse_question(question)
    assert (parsed.states, parsed.other_than, parsed.wants_best) == (
        states,
        other_than,
        wants_best,
    )


def test_search_index_stores_l2_normalized_text_vectors(lake, wide):
    vectors = [row.vector for row in search.build_index(lake, wide).profiles.take(20)]
    assert [vector.norm(2) for vector in vectors] == pytest.approx([1] * 20)
