"""Natural-language search over hospital profiles.

Each profile has two representations, neither using a language model: a TF-IDF vector of its text and
a national percentile rank per metric. This makes "best" and "worst" sort directions, not search terms.
"""

from collections.abc import Collection, Iterator
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardscore.jobs.publish import publish
from wardscore.models import tracking
from wardscore.models.peers import national_shares
from wardscore.models.questions import parse_question
from wardscore.operators.frames import left_join_null_safe
from wardscore.operators.latest import top_per_group
from wardscore.plans import scorecard
from wardscore.plans.scorecard import (
    LOWER_IS_BETTER,
    MEASURES,
    METRICS,
    build_profile_documents,
)
from wardscore.shipping import ship_package
from wardscore.sources.lakehouse import Lakehouse

INDEX_NAME = "hospital_search_index"

# Cap rows per file: one task sorts each file, and a profile with its vector is ten times the size of a curated row.
PROFILES_PER_FILE = 100_000

# Dimension columns the index needs in addition to the scorecard columns.
EXTRA_COLUMNS = ("city", "hospital_ownership")

# Text matches identify the relevant hospitals and metric ranks only order them, so text gets the higher weight.
WORD_WEIGHT = 0.9

# Out-of-range values are reporting errors and must not rank a hospital best or worst.
VALID_RANGES = {
    **{
        measure.column: (
            0,
            100 if measure.data_type == scorecard.PERCENT else float("inf"),
        )
        for measure in MEASURES
    },
    scorecard.READMISSION_RATE.column: (0, 1),
    "overall_rating": (1, 5),
}

_PARSED_QUESTIONS_SCHEMA = (
    "question_id bigint, question string, states array<string>, other_than array<string>, types array<string>, "
    "wants_best map<string, boolean>, words array<string>"
)


class SearchIndex(NamedTuple):
    """The persisted profiles, the states they cover, and the model that transforms `words` into a `vector`."""

    profiles: DataFrame
    states: Collection[str]
    vectorizer: PipelineModel


def _compute_metric_ranks(df: DataFrame) -> DataFrame:
    """Return a `standing` map per hospital with each metric's percentile rank, from 0 (worst) to 1 (best)."""
    valid_metrics = {
        name: F.when(F.col(name).between(*bounds), F.col(name))
        for name, bounds in VALID_RANGES.items()
    }
    ranks = [
        1 - F.col(name) if name in LOWER_IS_BETTER else F.col(name) for name in METRICS
    ]
    rank_map = F.map_from_arrays(F.lit(list(METRICS)), F.array(*ranks))
    return national_shares(df.withColumns(valid_metrics)).select(
        "hospital_id", rank_map.alias("standing")
    )


def build_index(lake: Lakehouse, df: DataFrame) -> SearchIndex:
    """Publish a persisted scorecard's profiles with their text `vector` and `standing`, and save the vectorizer."""
    text = F.lower(F.concat_ws(" ", "profile", *EXTRA_COLUMNS))
    documents = build_profile_documents(
        df, keep=["hospital_name", "hospital_type", *EXTRA_COLUMNS]
    )
    documents = documents.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[\p{L}_]+"), 0)
    )
    stages = [
        HashingTF(inputCol="words", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=1),
        Normalizer(inputCol="weights", outputCol="vector"),
    ]
    # Add one empty document because IDF cannot be fitted on an empty corpus.
    empty_document = lake.spark.range(1).select(
        F.array().cast("array<string>").alias("words")
    )
    vectorizer = Pipeline(stages=stages).fit(
        documents.select("words").union(empty_document)
    )
    tracking.save_model(lake, INDEX_NAME, vectorizer)
    embedded = (
        vectorizer.transform(documents)
        .drop("counts", "weights")
        .join(_compute_metric_ranks(df), "hospital_id", "left")
    )
    published = publish(
        replace(lake, rows_per_file=min(lake.rows_per_file, PROFILES_PER_FILE)),
        INDEX_NAME,
        embedded,
    )
    return SearchIndex(published, lake.serving(INDEX_NAME).partitions(), vectorizer)


def _parse_questions(questions: DataFrame) -> DataFrame:
    ship_package(questions.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_QUESTIONS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | parse_question(row["question"])._asdict()
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return questions.select("question_id", "question").mapInArrow(
        parse_batches, _PARSED_QUESTIONS_SCHEMA
    )


def _term_weights() -> Column:
    """Convert the sparse `vector` column to a map from term index to weight."""
    vector = F.unwrap_udt(F.col("vector"))
    return F.map_filter(
        F.map_from_arrays(vector["indices"], vector["values"]),
        lambda _, weight: weight > 0,
    )


def _sum_map_values(map_col: Column) -> Column:
    return F.aggregate(
        F.map_values(map_col), F.lit(0.0), lambda total, value: total + value
    )


def _relevance_score() -> Column:
    """Score mainly by query term coverage, then by mean metric rank, or cosine similarity if no metric is requested."""
    query_terms = F.col("asked_terms")
    doc_terms = F.col("terms")
    ranks = F.col("standing")
    coverage = _sum_map_values(
        F.transform_values(
            query_terms,
            lambda term, weight: weight**2 * doc_terms[term].isNotNull().cast("int"),
        )
    )
    cosine = _sum_map_values(
        F.transform_values(
            query_terms,
            lambda term, weight: weight * F.coalesce(doc_terms[term], F.lit(0.0)),
        )
    )
    metric_scores = F.transform_values(
        "wants_best",
        lambda metric, best_first: F.when(best_first, ranks[metric]).otherwise(
            1 - ranks[metric]
        ),
    )
    has_word_overlap = F.arrays_overlap("words", "asked_words")
    base_score = F.when(
        F.size(metric_scores) > 0,
        _sum_map_values(metric_scores) / F.size(metric_scores),
    ).when(has_word_overlap, cosine)
    weighted_score = (
        WORD_WEIGHT * F.when(has_word_overlap, coverage).otherwise(0)
        + (1 - WORD_WEIGHT) * base_score
    )
    return F.when(F.size("asked_terms") > 0, weighted_score).otherwise(base_score)


def search_hospitals(
    index: SearchIndex, questions: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` hospitals for each `question_id` and `question`, with a relevance `score` from 0 to 1.

    Hospitals must match the state and type filters and report every requested metric. A question that
    matches nothing in the profiles returns no rows. All questions are scored in one scan of the index.
    Only keys and scores are ranked; the text columns are then joined back to the top results.
    """
    question_hash = F.xxhash64("question").alias("wording")
    queries = index.vectorizer.transform(_parse_questions(questions))
    all_states = F.lit(sorted(index.states)).cast("array<string>")
    states = F.array_except(
        F.when(F.size("states") > 0, F.col("states")).otherwise(all_states),
        "other_than",
    )
    queries = queries.select(
        "question_id",
        question_hash,
        "types",
        "wants_best",
        F.col("words").alias("asked_words"),
        _term_weights().alias("asked_terms"),
        F.explode(states).alias("state"),
    )
    matches_type = (F.size("types") == 0) | F.exists(
        "types", lambda word: F.lower("hospital_type").contains(word)
    )
    candidates = (
        index.profiles.withColumn("terms", _term_weights())
        .join(queries, "state")
        .where(matches_type)
    )
    scored = candidates.select(
        "question_id", "wording", "hospital_id", _relevance_score().alias("score")
    )
    top_k = top_per_group(
        scored, ["question_id"], [F.desc_nulls_last("score"), "hospital_id"], k
    ).dropna(subset="score")
    hospital_cols = ("hospital_id", "hospital_name", "state")
    question_texts = questions.select(
        "question_id", question_hash, "question"
    ).distinct()
    top_k = left_join_null_safe(top_k, question_texts, ["question_id", "wording"])
    top_k = top_k.join(index.profiles.select(*hospital_cols, "profile"), "hospital_id")
    return top_k.select(
        "question_id", "question", "position", *hospital_cols, "score", "profile"
    )
