"""Predefined corpus queries. Each applies one operator to a full table in an input directory."""

import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscore.errors import WardscoreError
from wardscore.llm.decontamination import find_contamination
from wardscore.llm.html_text import extract_text
from wardscore.llm.language import identify_language, learn_prototypes
from wardscore.llm.licenses import distinct_labels, scan_licenses
from wardscore.llm.mixing import (
    mix_documents,
    round_robin_schedule,
    compute_source_targets,
    with_steps,
    word_count,
)
from wardscore.llm.near_duplicates import find_near_duplicates
from wardscore.llm.passages import remove_repeated_passages
from wardscore.llm.quality import BASE_RULES, assess_quality
from wardscore.llm.token_files import read_token_files, write_token_files
from wardscore.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, archive_pages, read_warc
from wardscore.operators.frames import left_join_null_safe
from wardscore.scratch import materialize, scratch_folder
from wardscore.sources.inputs import Inputs

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table. Raises `MissingTableError` if it does not exist."""
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 150% data mix in training order and report each document's sampled word count and position range."""
    docs = read_table(spark, data_dir, "documents")
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(
        docs.select(row_no, "doc_id", "source", word_count().alias("size")), "sizes"
    )
    schedule = round_robin_schedule(doc_sizes)
    size = F.col("size")
    mixed_docs = with_steps(
        mix_documents(doc_sizes, schedule, size, position_as="position")
    )
    range_aggs = {
        "first_position": F.min("position"),
        "last_position": F.max("position"),
        "first_step": F.min("step"),
        "last_step": F.max("step"),
    }
    usage = mixed_docs.groupBy("row_no").agg(
        F.sum(size).alias("taken"),
        *(range_aggs[name].alias(name) for name in range_aggs),
    )
    doc_stats = doc_sizes.join(usage, "row_no", "left").fillna({"taken": 0})
    report = left_join_null_safe(
        doc_stats,
        materialize(compute_source_targets(doc_sizes, schedule, size), "targets"),
        ["source"],
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *range_aggs
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% split flagged `held_out` is excluded from prototype training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, learn_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_removed_chars = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        (F.size("spans") > 0).alias("has_duplicates"),
        F.size("spans").cast("long").alias("n_removed_spans"),
        n_removed_chars.alias("n_removed_chars"),
        F.col("first_doc").alias("first_doc_id"),
        "text",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC and summarize each record. Response metrics use the stored payload."""
    archive_dir = scratch_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    columns = ["record_type", "payload_digest", "headers", "http_headers", "payload"]
    records = read_warc(
        spark,
        archive_dir,
        columns,
        where=F.col("record_type").isin("response", "revisit"),
    )
    is_response = F.col("record_type") == "response"
    content_length = F.col("http_headers")["content-length"].cast("long")
    header_digest = F.substring_index("payload_digest", ":", -1)
    return records.select(
        F.col("headers")[PAGE_ID.lower()].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        F.col("headers")[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document references. The base metrics count only matches on a license name."""
    findings = scan_licenses(read_table(spark, data_dir, "documents"))
    name_matches = F.filter("matches", lambda match: match["kind"] == "name")
    return findings.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        F.array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_token_summary(
    docs: DataFrame,
    order: Sequence[Column] | None = None,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files (to scratch space by default) and read back each document's offset, length and checksum."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise WardscoreError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    write_token_files(
        docs, folder, f"{tokenizer_dir}/{TOKENIZER_FILE}", end_id=END_ID, order=order
    )
    tokenized_docs = read_token_files(docs.sparkSession, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write compressed token files in `doc_id` order and summarize the tokens stored for each document."""
    return stored_token_summary(
        read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and the result of all rules."""
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "broken_rules", F.array(*(F.lit(rule.name) for rule in BASE_RULES))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return assessed.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", broken_rules
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text."""
    texts = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
