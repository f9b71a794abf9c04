"""Predict whether a hospital will readmit more patients than expected.

The label comes from the readmission table and the features from the other three, so a hospital
without readmission data can still be scored.
"""

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import CARE, DIRECTORY, EXPERIENCE, READMISSIONS, FeedTables
from wardscore.jobs.run import Run
from wardscore.models import splits, tracking
from wardscore.operators.frames import from_rows
from wardscore.plans.scorecard import (
    EMERGENCY_WAIT,
    READMISSION_RATE,
    SEPSIS_CARE,
    measure_filter,
)
from wardscore.session import run_concurrently
from wardscore.sources.lakehouse import Lakehouse

EXPERIMENT = "readmission_risk"
TUNING_EXPERIMENT = "readmission_risk_tuning"

GBT_PARAMS = {"maxIter": 10, "stepSize": 0.3, "minInstancesPerNode": 10, "seed": 0}
DEFAULT_DEPTH = 3

PERCENT_FEATURES = ("top_box_percent", "bottom_box_percent", "response_rate_percent")
NUMERIC_FEATURES = (
    "rating",
    "emergency",
    *PERCENT_FEATURES,
    "emergency_wait",
    "sepsis_care",
)
CATEGORICAL_FEATURES = ("hospital_type", "hospital_ownership")

# Curated columns used to derive the labels and features.
SOURCE_COLUMNS = (
    *CATEGORICAL_FEATURES,
    *PERCENT_FEATURES,
    "overall_rating",
    "has_emergency_services",
    "excess_readmission_ratio",
    "score",
)

_FOLDS_SCHEMA = "max_depth int, fold int, n_train bigint, n_valid bigint, n_positive bigint, auc double"


class _FoldResult(NamedTuple):
    max_depth: int
    fold: int
    n_train: int
    n_valid: int
    n_positive: int
    auc: float | None


def _null_if_out_of_range(column: str, low: int, high: int) -> Column:
    return F.when(F.col(column).between(low, high), F.col(column).cast("double"))


def examples(curated: FeedTables) -> DataFrame:
    """Return one row per hospital with its features, nullable `label` and `split`.

    Features use only the hospital's own rows, which prevents test data from leaking into training.
    """
    labels = (
        curated[READMISSIONS]
        .filter(
            measure_filter([READMISSION_RATE], READMISSIONS)
            & F.col("excess_readmission_ratio").isNotNull()
        )
        .groupBy("hospital_id")
        .agg(
            (F.max_by("excess_readmission_ratio", "start_date") > 1)
            .cast("int")
            .alias("label")
        )
    )
    survey_averages = [
        F.avg(_null_if_out_of_range(name, 0, 100)).alias(name)
        for name in PERCENT_FEATURES
    ]
    experience = curated[EXPERIENCE].groupBy("hospital_id").agg(*survey_averages)
    care = (
        curated[CARE]
        .filter(measure_filter([EMERGENCY_WAIT, SEPSIS_CARE], CARE))
        .groupBy("hospital_id")
        .agg(
            F.avg(EMERGENCY_WAIT.value()).alias("emergency_wait"),
            F.avg(SEPSIS_CARE.value()).alias("sepsis_care"),
        )
    )
    df = curated[DIRECTORY].select(
        "hospital_id",
        *CATEGORICAL_FEATURES,
        _null_if_out_of_range("overall_rating", 1, 5).alias("rating"),
        F.col("has_emergency_services").cast("double").alias("emergency"),
    )
    for facts in (experience, care, labels):
        df = df.join(facts, "hospital_id", "left")
    return df.withColumn(
        "split",
        F.when(F.col("label").isNull(), "unlabelled").otherwise(splits.assign_split()),
    )


def fit(train_df: DataFrame, max_depth: int) -> PipelineModel | None:
    """Fit a preprocessing and gradient-boosted tree pipeline. Return None unless both classes are present.

    Missing numeric values are imputed with the training mean. Categorical features are hashed, so unseen
    categories need no special handling.
    """
    counts = train_df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        *[F.count(name).alias(name) for name in NUMERIC_FEATURES],
    ).first()
    if not 0 < counts.n_positive < counts.n_rows:
        return None
    populated_cols = [name for name in NUMERIC_FEATURES if counts[name]]
    imputed_cols = [f"{name}_filled" for name in populated_cols]
    stages = [
        *(
            [Imputer(inputCols=populated_cols, outputCols=imputed_cols)]
            if populated_cols
            else []
        ),
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES), outputCol="categories", numFeatures=32
        ),
        VectorAssembler(inputCols=[*imputed_cols, "categories"], outputCol="features"),
        GBTClassifier(maxDepth=max_depth, **GBT_PARAMS),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_risk(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a `risk` column with the positive-class probability, or 0.5 if there is no model."""
    if model is None:
        return df.withColumn("risk", F.lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("risk")
    )


def _evaluate(
    df: DataFrame, model: PipelineModel | None
) -> tuple[int, int, float | None]:
    """Return the row count, positive count and exact ROC AUC (None if the model or either class is missing)."""
    n_rows, n_positive = df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if model is None or not 0 < n_positive < n_rows:
        return n_rows, n_positive, None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return n_rows, n_positive, evaluator.evaluate(with_risk(df, model))


def train_and_score(
    lake: Lakehouse, df: DataFrame, run: Run, max_depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Fit on the training split of the persisted `examples` output and score every hospital.

    Save the model and log its test AUC. Scoring uses the model reloaded from storage.
    """
    model = fit(df.filter(F.col("split") == "train"), max_depth)
    path = tracking.save_model(lake, EXPERIMENT, model) if model else None
    model = PipelineModel.load(path) if path else None
    n_test, _, auc = _evaluate(df.filter(F.col("split") == "test"), model)
    trial = tracking.Trial(
        {**GBT_PARAMS, "maxDepth": max_depth},
        {"test_rows": n_test, "test_auc": auc},
        path,
    )
    tracking.record(lake, EXPERIMENT, run, [trial])
    return with_risk(df, model).select("hospital_id", "split", "label", "risk")


def tune_max_depth(
    lake: Lakehouse,
    df: DataFrame,
    run: Run,
    depths: Sequence[int] = (2, 4, 6),
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate tree depths on the training `examples`, log every trial, and refit and save the best model.

    Return one row per depth and fold. The best depth has the highest mean AUC, with ties broken by smallest depth.
    """
    train_df = df.filter(F.col("split") == "train")
    fold = splits.fold(n_folds)
    n_rows = train_df.count()

    def evaluate_fold(max_depth: int, validation_fold: int) -> _FoldResult:
        model = fit(train_df.filter(fold != validation_fold), max_depth)
        n_valid, n_positive, auc = _evaluate(
            train_df.filter(fold == validation_fold), model
        )
        return _FoldResult(
            max_depth, validation_fold, n_rows - n_valid, n_valid, n_positive, auc
        )

    results = run_concurrently(
        lake.spark,
        [partial(evaluate_fold, depth, n) for depth in depths for n in range(n_folds)],
    )

    def mean_auc(depth: int) -> float:
        return fmean(
            [
                result.auc
                for result in results
                if result.max_depth == depth and result.auc is not None
            ]
            or [0.0]
        )

    best_depth = max(sorted(depths), key=mean_auc)
    trials = [
        tracking.Trial(
            {**GBT_PARAMS, "maxDepth": result.max_depth, "fold": result.fold},
            {"auc": result.auc},
        )
        for result in results
    ]
    if model := fit(train_df, best_depth):
        path = tracking.save_model(lake, TUNING_EXPERIMENT, model)
        trials.append(
            tracking.Trial(
                {**GBT_PARAMS, "maxDepth": best_depth},
                {"mean_auc": mean_auc(best_depth)},
                path,
            )
        )
    tracking.record(lake, TUNING_EXPERIMENT, run, trials)
    return from_rows(lake.spark, results, _FOLDS_SCHEMA).withColumn(
        "is_best", F.col("max_depth") == best_depth
    )
