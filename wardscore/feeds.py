"""Definitions of the four source feeds: raw schemas, cleaning rules and primary keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardscore.functions.numbers import parse_number, parse_whole
from wardscore.functions.text import (
    is_withheld,
    is_yes,
    key_text,
    padded_code,
    upper_text,
)
from wardscore.functions.times import parse_date

# Added to every raw row on load: ingestion timestamp, source file and batch ID.
AUDIT_COLUMNS = {
    "_ingest_ts": "timestamp_ntz",
    "_source_file": "string",
    "_batch_id": "string",
}


def source_columns(raw_schema: StructType) -> list[str]:
    """Return a raw table's column names, excluding the audit columns."""
    return [name for name in raw_schema.names if name not in AUDIT_COLUMNS]


@dataclass(frozen=True)
class Field:
    """A curated column and its cleaning rule. The raw source column is `renamed_from` if set, otherwise `name`."""

    name: str
    clean: Callable[[Column], Column] = F.trim
    renamed_from: str | None = None

    @property
    def source(self) -> str:
        return self.renamed_from or self.name

    def value(self) -> Column:
        """Return the expression that cleans the raw source column."""
        return self.clean(F.col(self.source))


@dataclass(frozen=True, eq=False, repr=False)
class Feed:
    """A source feed. The order of `fields` is also the tie-break order for deduplication."""

    name: str
    curated_table: str
    raw_columns: tuple[str, ...]
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    measure_id: str | None = None
    measure_name: str | None = None

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def raw_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def raw_schema(self) -> str:
        types = dict.fromkeys(self.raw_columns, "string") | AUDIT_COLUMNS
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key curated columns."""
        return [field.name for field in self.fields if field.name not in self.keys]

    @property
    def parsed_fields(self) -> list[Field]:
        """The fields parsed as numbers or dates, which become null if parsing fails."""
        return [field for field in self.fields if field.clean in _PARSERS]

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


FeedTables = Mapping[Feed, DataFrame]

_parse_rate = partial(parse_number, data_type="decimal(5,4)")
_parse_percent = partial(parse_number, data_type="decimal(5,2)")
_PARSERS = (parse_whole, parse_date, _parse_rate, _parse_percent)

HOSPITAL_ID = Field("hospital_id", partial(padded_code, width=6), "facility_id")

DIRECTORY = Feed(
    name="hospital_general",
    curated_table="silver_hospital",
    raw_columns=(
        "facility_id",
        "facility_name",
        "address",
        "city_town",
        "state",
        "zip_code",
        "county_parish",
        "telephone_number",
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        "hospital_overall_rating",
    ),
    fields=(
        HOSPITAL_ID,
        Field("hospital_name", renamed_from="facility_name"),
        Field("state", upper_text),
        Field("city", renamed_from="city_town"),
        Field("address"),
        Field("zip_code", partial(padded_code, width=5)),
        Field("hospital_type"),
        Field("hospital_ownership"),
        Field("county", renamed_from="county_parish"),
        Field("phone", renamed_from="telephone_number"),
        Field("has_emergency_services", is_yes, "emergency_services"),
        Field("is_overall_rating_suppressed", is_withheld, "hospital_overall_rating"),
        Field("overall_rating", parse_whole, "hospital_overall_rating"),
    ),
    keys=("hospital_id",),
)

READMISSIONS = Feed(
    name="readmissions",
    curated_table="silver_readmission_measure",
    raw_columns=(
        "facility_id",
        "measure_id",
        "measure_name",
        "start_date",
        "end_date",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "number_of_discharges",
    ),
    fields=(
        HOSPITAL_ID,
        Field("measure_id", key_text),
        Field("measure_name"),
        Field("start_date", parse_date),
        Field("end_date", parse_date),
        Field("excess_readmission_ratio", _parse_rate),
        Field("predicted_readmission_rate", _parse_rate),
        Field("expected_readmission_rate", _parse_rate),
        Field("number_of_discharges", parse_whole),
    ),
    keys=("hospital_id", "measure_id", "start_date"),
    measure_id="measure_id",
    measure_name="measure_name",
)

EXPERIENCE = Feed(
    name="hcahps",
    curated_table="silver_patient_experience",
    raw_columns=(
        "facility_id",
        "hcahps_measure_id",
        "hcahps_question",
        "top_box_percent",
        "bottom_box_percent",
        "response_rate_percent",
    ),
    fields=(
        HOSPITAL_ID,
        Field("hcahps_measure_id", key_text),
        Field("hcahps_question"),
        Field("top_box_percent", _parse_percent),
        Field("bottom_box_percent", _parse_percent),
        Field("response_rate_percent", _parse_percent),
    ),
    keys=("hospital_id", "hcahps_measure_id"),
    measure_id="hcahps_measure_id",
    measure_name="hcahps_question",
)

CARE = Feed(
    name="timely_care",
    curated_table="silver_care_measure",
    raw_columns=(
        "facility_id",
        "measure_id",
        "measure_name",
        "score",
        "sample",
        "footnote",
    ),
    fields=(
        HOSPITAL_ID,
        Field("measure_id", key_text),
        Field("measure_name"),
        Field("score"),
        Field("sample", parse_whole),
        Field("footnote"),
    ),
    keys=("hospital_id", "measure_id"),
    measure_id="measure_id",
    measure_name="measure_name",
)

MEASURE_FEEDS = (READMISSIONS, EXPERIENCE, CARE)
FEEDS = (DIRECTORY, *MEASURE_FEEDS)
