"""Read and write WARC files, and archive pages with payload deduplication."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.llm.warc_source import COLUMN_TYPES, WarcDataSource
from wardscore.scratch import workspace
from wardscore.shipping import ship_package
from wardscore.sources import files

# Smaller payloads take less space than the revisit headers that would replace them.
MIN_REVISIT_BYTES = 100

# Headers for a page's ID and, on revisit records, the ID of the original page.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register_warc(spark: SparkSession) -> None:
    """Register `format("warc")` and enable filter pushdown for Python data sources in the session."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a WARC file, or all WARC files under a directory, filtered by a predicate on `columns`.

    Header predicates in `where` are evaluated before the payload is read. Omit `payload` from `columns`
    to skip reading payloads entirely.
    """
    register_warc(spark)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .load(files.to_absolute_path(spark, path))
        .filter(where)
    )
    # Spark 4.1 caches the filters last pushed down to a loaded Python data source and applies them to every
    # other query on it. This always-true, non-deterministic filter blocks pushdown of any later filters.
    return records.filter(F.monotonically_increasing_id() >= 0)


def write_warc(records: DataFrame, folder: str) -> None:
    """Append records with the `read_warc` schema to the archives in `folder`. Missing columns are treated as null."""
    spark = records.sparkSession
    register_warc(spark)
    files.ensure_folder(spark, folder)
    records.write.format("warc").mode("append").save(
        files.to_absolute_path(spark, folder)
    )


def _record_id(page_id_col: str, url_col: str, date: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can compute the ID of the record it refers to."""
    name_hash = F.md5(F.concat_ws(" ", F.lit(date), "digest", page_id_col, url_col))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _to_warc_records(pages: DataFrame, date: str) -> DataFrame:
    is_revisit = F.col("original_id").isNotNull()
    revisit_headers = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.col("original_url"),
        "WARC-Refers-To-Date": F.lit(date),
        REFERS_TO_PAGE_ID: F.col("original_id"),
    }
    headers = {
        name: F.when(is_revisit, value) for name, value in revisit_headers.items()
    } | {PAGE_ID: F.col("page_id")}
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }

    def to_string_map(values: dict[str, Column]) -> Column:
        return F.create_map(
            *(
                col
                for name, value in values.items()
                for col in (F.lit(name), value.cast("string"))
            )
        )

    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", "url", date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id("original_id", "original_url", date)).alias(
            "refers_to"
        ),
        to_string_map(headers).alias("headers"),
        F.lit(200).alias("http_status"),
        to_string_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`), with the UTC timestamp `captured_at`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes a
    response record and the rest become header-only revisit records that refer to it. Null HTML is written
    as an empty payload and a null URL as `about:blank`. Pages with a null ID are always responses, and
    duplicate rows produce duplicate records. Other columns are ignored, and empty input yields an empty directory.

    Originals are identified by digest alone and joined back by page ID, so a common payload cannot skew that join.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    with workspace(pages.sparkSession) as store:
        candidates = store(
            pages.filter(F.length("payload") >= min_revisit_bytes)
            .dropna(subset="page_id")
            .drop("payload")
        )
        first_page = F.min(
            F.struct(
                F.col("page_id").alias("original_id"),
                F.col("url").alias("original_url"),
            )
        )
        digest_groups = candidates.groupBy("digest").agg(
            first_page.alias("first"), F.count("*").alias("n_pages")
        )
        originals = store(
            digest_groups.filter(F.col("n_pages") > 1).select("digest", "first.*")
        )
        revisits = (
            candidates.drop("url")
            .join(originals, "digest")
            .filter(F.col("page_id") > F.col("original_id"))
        )
        pages_with_originals = pages.join(
            store(revisits.distinct()), ["page_id", "digest"], "left"
        )
        write_warc(
            _to_warc_records(pages_with_originals, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
            folder,
        )
