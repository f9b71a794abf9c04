"""Forecast a hospital's latest readmission rate from its earlier periods.

The model predicts the change from the previous rate. Single-period rates are noisy, so it mostly
learns mean reversion towards the hospital's historical average and its expected rate.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscore.jobs.run import Run
from wardscore.models import splits, tracking
from wardscore.plans.trends import RATE_COLUMN
from wardscore.sources.lakehouse import Lakehouse

EXPERIMENT = "readmission_forecast"

REGRESSION_PARAMS = {"regParam": 1e-6}
FEATURES = ("gap_to_own_mean", "gap_to_expected")


def build_examples(readmissions: DataFrame) -> DataFrame:
    """Return the latest valid rate and its lag features for each hospital and measure with at least two valid rates."""
    rate = F.col(RATE_COLUMN)
    expected = F.col("expected_readmission_rate")
    window = Window.partitionBy("hospital_id", "measure_id").orderBy("start_date")
    previous = F.lag(rate).over(window)

    def gap_to_historical_mean(value: Column) -> Column:
        historical_mean = F.avg(value.cast("double")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(historical_mean - previous, F.lit(0.0))

    periods = readmissions.filter(rate.between(0, 1)).select(
        "hospital_id",
        "measure_id",
        "start_date",
        splits.assign_split().alias("split"),
        previous.alias("previous_rate"),
        rate.alias("actual_rate"),
        gap_to_historical_mean(rate).alias("gap_to_own_mean"),
        gap_to_historical_mean(F.when(expected.between(0, 1), expected)).alias(
            "gap_to_expected"
        ),
        F.lead(rate).over(window).isNull().alias("is_newest"),
    )
    return periods.filter(F.col("is_newest") & F.col("previous_rate").isNotNull()).drop(
        "is_newest"
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a linear regression on the change in rate. Return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(**REGRESSION_PARAMS),
    ]
    rate_change = (F.col("actual_rate") - F.col("previous_rate")).cast("double")
    return Pipeline(stages=stages).fit(train_df.withColumn("label", rate_change))


def train_and_forecast(lake: Lakehouse, df: DataFrame, run: Run) -> DataFrame:
    """Fit on the training split of the persisted `build_examples` output and forecast every row.

    Save the model and log its test MAE alongside that of a naive baseline that repeats the previous rate.
    """
    model = fit(df.filter(F.col("split") == "train"))
    predictions = (
        model.transform(df) if model else df.withColumn("prediction", F.lit(0.0))
    )
    rate = F.least(
        F.greatest(F.col("previous_rate") + F.col("prediction"), F.lit(0.0)), F.lit(1.0)
    )
    forecasts = predictions.select(
        *df.drop(*FEATURES).columns, rate.alias("forecast_rate")
    )

    def mae(column: str) -> Column:
        return F.avg(F.abs(F.col(column).cast("double") - F.col("actual_rate"))).alias(
            f"test_mae_{column}"
        )

    metrics = forecasts.filter(F.col("split") == "test").agg(
        mae("forecast_rate"), mae("previous_rate")
    )
    path = tracking.save_model(lake, EXPERIMENT, model) if model else None
    tracking.record(
        lake,
        EXPERIMENT,
        run,
        [tracking.Trial(REGRESSION_PARAMS, metrics.first().asDict(), path)],
    )
    return forecasts
