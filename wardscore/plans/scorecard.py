"""The wide scorecard: one row per hospital with its rating and eight headline measures."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import (
    CARE,
    DIRECTORY,
    EXPERIENCE,
    HOSPITAL_ID,
    READMISSIONS,
    Feed,
    FeedTables,
)
from wardscore.functions.numbers import parse_number, rounded_mean
from wardscore.operators.frames import conform_to_schema
from wardscore.plans import silver

# Storage types of the measures, with their decimal places.
RATE = "decimal(6,4)"
PERCENT = "decimal(5,2)"
MINUTES = "int"
_DECIMAL_PLACES = {RATE: 4, PERCENT: 2, MINUTES: 0}


@dataclass(frozen=True)
class Measure:
    """A scorecard column: the mean of `source` over a hospital's curated rows for one measure ID."""

    column: str
    feed: Feed
    measure_id: str
    source: str
    data_type: str

    def value(self) -> Column:
        """Return a curated row's value, or null if the row belongs to another measure or has no valid number."""
        value = F.col(self.source)
        if self.feed is CARE:
            value = parse_number(
                value, f"decimal(18,{_DECIMAL_PLACES[self.data_type]})"
            ).try_cast(self.data_type)
        return F.when(F.col(self.feed.measure_id) == self.measure_id, value)

    def mean(self) -> Column:
        """Return the aggregate expression that computes this scorecard column from a hospital's curated rows."""
        return (
            rounded_mean(self.value(), _DECIMAL_PLACES[self.data_type])
            .try_cast(self.data_type)
            .alias(self.column)
        )


# Map each scorecard column to the publisher's measure ID.
READMISSION_RATE = Measure(
    "readmission_rate_overall",
    READMISSIONS,
    "READM_30_HOSP_WIDE",
    "predicted_readmission_rate",
    RATE,
)
HEART_ATTACK = Measure(
    "excess_readmission_ratio_heart_attack",
    READMISSIONS,
    "READM_30_AMI",
    "excess_readmission_ratio",
    RATE,
)
HEART_FAILURE = Measure(
    "excess_readmission_ratio_heart_failure",
    READMISSIONS,
    "READM_30_HF",
    "excess_readmission_ratio",
    RATE,
)
COMMUNICATION = Measure(
    "hcahps_communication_topbox",
    EXPERIENCE,
    "H_COMP_1_A_P",
    "top_box_percent",
    PERCENT,
)
CLEANLINESS = Measure(
    "hcahps_cleanliness_topbox",
    EXPERIENCE,
    "H_CLEAN_HSP_A_P",
    "top_box_percent",
    PERCENT,
)
OVERALL_EXPERIENCE = Measure(
    "hcahps_overall_topbox", EXPERIENCE, "H_OVERALL", "top_box_percent", PERCENT
)
EMERGENCY_WAIT = Measure("ed_wait_time_minutes", CARE, "OP_18b", "score", MINUTES)
SEPSIS_CARE = Measure("sepsis_care_pct", CARE, "SEP_1", "score", PERCENT)

MEASURES = (
    READMISSION_RATE,
    HEART_ATTACK,
    HEART_FAILURE,
    COMMUNICATION,
    CLEANLINESS,
    OVERALL_EXPERIENCE,
    EMERGENCY_WAIT,
    SEPSIS_CARE,
)

# All metrics a hospital can be ranked on.
METRICS = ("overall_rating", *[measure.column for measure in MEASURES])
LOWER_IS_BETTER = (
    READMISSION_RATE.column,
    HEART_ATTACK.column,
    HEART_FAILURE.column,
    EMERGENCY_WAIT.column,
)

SCORECARD_TYPES = {
    "hospital_id": "string",
    "hospital_name": "string",
    "state": "string",
    "hospital_type": "string",
    "overall_rating": "int",
    "year": "int",
    **{measure.column: measure.data_type for measure in MEASURES},
    "_gold_ts": "timestamp_ntz",
    "_source_batch_id": "string",
}


def get_source_feeds(measures: Sequence[Measure]) -> list[Feed]:
    """Return the distinct source feeds of the given measures."""
    return list(dict.fromkeys(measure.feed for measure in measures))


def measure_filter(measures: Sequence[Measure], feed: Feed) -> Column:
    """Return a predicate matching the curated rows of `feed` for `measures`. Catalyst pushes it down to the scan."""
    return F.col(feed.measure_id).isin(
        [measure.measure_id for measure in measures if measure.feed is feed]
    )


def build(
    curated: FeedTables,
    built_at: Column,
    *,
    measures: Sequence[Measure] = MEASURES,
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the scorecard from the curated tables. Measures that are not requested are typed nulls.

    Each measure table is aggregated to one row per hospital before it is joined to the dimension, so all
    joins are one-to-one. With `per`, a separate scorecard is built for each value of those columns.
    `keep` lists additional dimension columns to pass through.
    """
    join_keys = ["hospital_id", *per]
    wide_df = curated[DIRECTORY].withColumns(
        {
            "year": F.year("_ingest_ts"),
            "_gold_ts": built_at,
            "_source_batch_id": F.col("_batch_id"),
        }
    )
    for feed in get_source_feeds(measures):
        means = [measure.mean() for measure in measures if measure.feed is feed]
        wide_df = wide_df.join(
            curated[feed]
            .filter(measure_filter(measures, feed))
            .groupBy(*join_keys)
            .agg(*means),
            join_keys,
            "left",
        )
    column_types = dict(wide_df.dtypes)
    return conform_to_schema(
        wide_df, SCORECARD_TYPES | {name: column_types[name] for name in (*per, *keep)}
    )


def build_from_raw(
    raw: FeedTables,
    built_at: Column,
    *,
    measures: Sequence[Measure] = MEASURES,
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the scorecard directly from raw history, curating only the rows and columns it uses."""
    curated = silver.build_curated_tables(
        raw, per=per, needed=get_source_columns(measures)
    )
    return build(curated, built_at, measures=measures, per=per, keep=keep)


def build_for_state(
    raw: FeedTables,
    built_at: Column,
    state: str,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Build one state's scorecard from raw history, filtering out other hospitals' measure rows before curation."""
    curated = {
        DIRECTORY: silver.hospitals(raw[DIRECTORY]).filter(F.col("state") == state)
    }
    state_hospital_ids = curated[DIRECTORY].select("hospital_id")
    for feed in get_source_feeds(measures):
        state_df = raw[feed].join(
            state_hospital_ids, HOSPITAL_ID.value() == F.col("hospital_id"), "left_semi"
        )
        curated[feed] = silver.get_latest_records(
            feed, state_df, needed=get_source_columns(measures)
        )
    return build(curated, built_at, measures=measures)


def build_yearly(
    raw: FeedTables, built_at: Column, years: Sequence[int] | None = None
) -> DataFrame:
    """Build a scorecard from the rows loaded in each of `years` (all years by default), in a single scan."""
    year = F.year("_ingest_ts")
    year_filter = F.lit(True) if years is None else year.isin(list(years))
    raw_with_year = {
        feed: df.filter(year_filter).withColumn("load_year", year)
        for feed, df in raw.items()
    }
    return build_from_raw(raw_with_year, built_at, per=["load_year"]).drop("load_year")


def get_source_columns(measures: Sequence[Measure]) -> set[str]:
    """Return the curated columns required to compute the rating and the given measures."""
    return {"overall_rating", *[measure.source for measure in measures]}


def build_base(dimension: DataFrame, built_at: Column) -> DataFrame:
    """Build the scorecard in its originally published schema: dimension data only, with seven null measure columns."""
    return build({DIRECTORY: dimension}, built_at, measures=()).drop(
        HEART_FAILURE.column
    )


def build_feature_snapshots(raw: FeedTables, dates: Sequence[date]) -> DataFrame:
    """Build point-in-time snapshots of the scorecard metrics as of the start of each date, in a single scan."""
    as_of_date = F.explode(F.lit(sorted(set(dates)))).alias("as_of_date")
    raw_as_of = {
        feed: df.select("*", as_of_date).filter(
            F.col("_ingest_ts").cast("date") < F.col("as_of_date")
        )
        for feed, df in raw.items()
    }
    snapshots = build_from_raw(raw_as_of, F.lit(None), per=["as_of_date"])
    return snapshots.select(
        "hospital_id", "as_of_date", "state", "hospital_type", *METRICS
    )


def unpivot_metrics(scorecard: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per hospital and `metric`, with `value` as a double. Null values are preserved."""
    values = [F.col(name).cast("double").alias(name) for name in METRICS]
    return scorecard.unpivot(list(id_columns), values, "metric", "value")


def direction_adjusted_value() -> Column:
    """Return the `value` of an `unpivot_metrics` row, negated where lower is better so that higher is always better."""
    return F.when(F.col("metric").isin(*LOWER_IS_BETTER), -F.col("value")).otherwise(
        F.col("value")
    )


def build_profile_documents(
    scorecard: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one text document per hospital, with a 'column: value' line for each non-null profile column."""
    profile_columns = ("hospital_name", "state", "hospital_type", *METRICS)
    lines = [
        F.concat(F.lit(f"{name}: "), F.col(name).cast("string"))
        for name in profile_columns
    ]
    return scorecard.select(
        "hospital_id",
        "state",
        F.concat_ws("\n", *lines).alias("profile"),
        sum(F.col(name).isNotNull().cast("int") for name in profile_columns).alias(
            "n_facts"
        ),
        "_source_batch_id",
        *keep,
    )
