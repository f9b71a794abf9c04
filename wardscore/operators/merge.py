"""Row-level merge (upsert) helpers. Joins are not null-safe, so a key containing a null never matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscore.errors import DuplicateKeyError


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no matching key in `other`."""
    return df.join(other.select(*keys), list(keys), "left_anti").select(df.columns)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with a matching key in `other`."""
    return df.join(other.select(*keys), list(keys), "left_semi").select(df.columns)


def with_merge_action(
    merged: DataFrame, target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each merged row with its `action`: 'updated', 'inserted' or 'kept'."""
    target_keys = target.select(*keys, F.lit(True).alias("_in_target"))
    source_keys = source.select(*keys, F.lit(True).alias("_in_source"))
    action = (
        F.when(F.col("_in_source") & F.col("_in_target"), "updated")
        .when(F.col("_in_source"), "inserted")
        .otherwise("kept")
    )
    joined = merged.join(target_keys, list(keys), "left").join(
        source_keys, list(keys), "left"
    )
    return joined.select(*merged.columns, action.alias("action"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `n_rows` count, ignoring keys that contain a null."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError`, with an example, if `df` has duplicate keys."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"the merge source repeats a key: {duplicate.asDict()}")
