"""The curated (silver) layer: typed rows, deduplicated to the latest record per key."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscore.feeds import DIRECTORY, Feed, FeedTables
from wardscore.functions.times import timestamp_literal
from wardscore.operators.latest import latest_per_key

# Deduplication keeps the latest row per key by these columns; the feed's fields break any remaining ties.
RECENCY_COLUMNS = ("_ingest_ts", "_batch_id")


def filter_loaded_before(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw rows loaded strictly before `cutoff`, regardless of batch."""
    return raw_df.filter(F.col("_ingest_ts") < timestamp_literal(cutoff))


def filter_loaded_since(raw_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw rows loaded at or after `cutoff`, regardless of batch."""
    return raw_df.filter(F.col("_ingest_ts") >= timestamp_literal(cutoff))


def has_key(feed: Feed) -> Column:
    """Return whether every key column of a raw row is non-null after cleaning."""
    return reduce(and_, [feed.field(key).value().isNotNull() for key in feed.keys])


def has_state() -> Column:
    """Return whether a typed directory row has a non-null, non-empty state."""
    return F.col("state").isNotNull() & (F.col("state") != "")


def get_prunable_attributes(feed: Feed, needed: Collection[str] | None) -> list[str]:
    """Return the attributes after the last one in `needed`, or an empty list if `needed` is None."""
    return (
        []
        if needed is None
        else list(takewhile(lambda name: name not in needed, reversed(feed.attributes)))
    )


def clean_and_cast(
    feed: Feed,
    raw_df: DataFrame,
    *,
    keep: Sequence[str] = (),
    needed: Collection[str] | None = None
) -> DataFrame:
    """Clean and cast every raw row, passing through the raw columns in `keep`.

    With `needed`, the attributes after the last needed one are pruned. They could only break ties
    between rows that match on all needed columns, so they need not be read, parsed or shuffled.
    """
    fields = [
        field
        for field in feed.fields
        if field.name not in get_prunable_attributes(feed, needed)
    ]
    return raw_df.select(
        *[field.value().alias(field.name) for field in fields],
        *dict.fromkeys([*RECENCY_COLUMNS, *keep])
    )


def get_latest_records(
    feed: Feed,
    raw_df: DataFrame,
    *,
    per: Sequence[str] = (),
    needed: Collection[str] | None = None
) -> DataFrame:
    """Return the latest record per key within each group of the raw columns `per`, dropping incomplete keys."""
    keyed_df = clean_and_cast(feed, raw_df, keep=per, needed=needed).dropna(
        subset=list(feed.keys)
    )
    return latest_per_key(keyed_df, [*feed.keys, *per], RECENCY_COLUMNS)


def hospitals(
    raw_df: DataFrame, *, per: Sequence[str] = (), needed: Collection[str] | None = None
) -> DataFrame:
    """Build the hospital dimension. A hospital is dropped if its latest row has no state, even if an older row does."""
    needed = None if needed is None else {"state", *needed}
    return get_latest_records(DIRECTORY, raw_df, per=per, needed=needed).filter(
        has_state()
    )


def build_curated_tables(
    raw: FeedTables, *, per: Sequence[str] = (), needed: Collection[str] | None = None
) -> FeedTables:
    """Build the curated table for each given feed. Measure rows are not yet enriched with their hospital's state."""
    return {
        feed: (
            hospitals(df, per=per, needed=needed)
            if feed is DIRECTORY
            else get_latest_records(feed, df, per=per, needed=needed)
        )
        for feed, df in raw.items()
    }


def with_state(measures_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the hospital's state to each measure row. Unmatched rows are kept so the quality checks can flag them."""
    joined_df = measures_df.join(
        dimension.select("hospital_id", "state"), "hospital_id", "left"
    )
    return joined_df.select(
        *[name for name in measures_df.columns if name not in RECENCY_COLUMNS],
        "state",
        *RECENCY_COLUMNS
    )


def deduplicate_and_validate(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Deduplicate and validate a feed in one scan and one shuffle. Rejected rows get a `reason` and a JSON `record`.

    'bad_key' marks a raw row with a key column that is missing or cannot be parsed. 'no_state' marks a
    hospital's latest directory row, already cleaned, that has no state.
    """
    df = clean_and_cast(
        feed,
        raw_df.withColumn("record", F.struct(*feed.raw_columns, "_source_file")),
        keep=["record"],
    )
    has_bad_key = ~reduce(and_, [F.col(key).isNotNull() for key in feed.keys])
    # Give each row with a bad key a unique ID so that deduplication does not drop it.
    bad_key_columns = {
        "record": F.when(has_bad_key, F.to_json("record")),
        "_row": F.when(has_bad_key, F.monotonically_increasing_id()),
    }
    df = latest_per_key(
        df.withColumns(bad_key_columns), [*feed.keys, "_row"], RECENCY_COLUMNS
    )
    is_missing_state = ~has_state() if feed is DIRECTORY else F.lit(False)
    reason = F.when(F.col("_row").isNotNull(), "bad_key").when(
        is_missing_state, "no_state"
    )
    record = F.coalesce(
        "record",
        F.when(is_missing_state, F.to_json(F.struct(*feed.keys, *feed.attributes))),
    )
    return df.withColumns({"reason": reason, "record": record}).drop("_row")


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows from the output of `deduplicate_and_validate`."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "record")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of `deduplicate_and_validate`."""
    return validated_df.dropna(subset="reason").select(
        "reason", "hospital_id", "record", *RECENCY_COLUMNS
    )
