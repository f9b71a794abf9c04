"""Pipeline that converts raw documents into token files in training order.

Each stage reads the previous stage's output back from Parquet, so losing an executor only recomputes
part of one stage. Every stage except the last returns exactly its input columns, regardless of their
names. See the operators in `wardscore.llm` for edge-case handling. In short, null and blank texts
fail the quality rules, duplicate rows are deduplicated along with near-duplicates, and a null ID,
language or source does not cause a document to be dropped. Empty input produces no tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from wardscore.llm.decontamination import decontaminate
from wardscore.llm.mixing import mix_documents, round_robin_schedule, word_count
from wardscore.llm.near_duplicates import drop_near_duplicates
from wardscore.llm.quality import drop_low_quality
from wardscore.llm.queries import read_table, stored_token_summary
from wardscore.llm.token_files import stored_order
from wardscore.scratch import materialize, workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents with less than 5% benchmark overlap."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in curriculum order, sampled or repeated to meet each source's target."""
    return mix_documents(docs, round_robin_schedule(docs), word_count())


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files in stored document order, then read them back to summarize each document."""
    return stored_token_summary(docs, stored_order(), folder)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Intermediate tables are deleted at the end.

    Token files are written to the new directory `token_folder`, or to scratch space by default.
    """
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir, token_folder), last_name)
