"""Cleaning functions for raw strings and headers. Trimming removes spaces only, and nulls are preserved."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that the publisher uses for suppressed values.
WITHHELD_MARKERS = ("Not Available", "N/A", "*")

# In headers, separators are replaced with underscores and punctuation is removed.
HEADER_SEPARATORS = " -/"
HEADER_PUNCTUATION = "(),"


def key_text(value: Column) -> Column:
    """Trim a key column, converting blank strings to null."""
    trimmed = F.trim(value)
    return F.when(trimmed != "", trimmed)


def upper_text(value: Column) -> Column:
    """Trim and uppercase a string."""
    return F.upper(F.trim(value))


def padded_code(value: Column, width: int) -> Column:
    """Trim a code and left-pad it with zeros to `width`. Longer codes are not truncated; blanks become null."""
    trimmed = F.trim(value)
    return F.when(F.length(trimmed) >= width, trimmed).when(
        trimmed != "", F.lpad(trimmed, width, "0")
    )


def is_yes(value: Column) -> Column:
    """Check whether the trimmed string equals 'yes', ignoring case."""
    return upper_text(value) == "YES"


def is_withheld(value: Column) -> Column:
    """Check whether the string exactly matches one of the publisher's suppression markers."""
    return value.isin(*WITHHELD_MARKERS)


def normalize_header(header: Column) -> Column:
    """Normalize a column of CSV headers to snake_case: 'City/Town' becomes 'city_town'."""
    stripped = F.regexp_replace(header, r"(?U)^\s+|\s+\z", "")
    return F.translate(
        F.lower(stripped),
        HEADER_SEPARATORS + HEADER_PUNCTUATION,
        "_" * len(HEADER_SEPARATORS),
    )


def normalize_column_name(header: str) -> str:
    """Normalize a schema's column name using the same rules as `normalize_header`."""
    underscored = re.sub(
        f"[{re.escape(HEADER_SEPARATORS)}]", "_", header.strip().lower()
    )
    return re.sub(f"[{re.escape(HEADER_PUNCTUATION)}]", "", underscored)
