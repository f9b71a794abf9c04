"""Test the corpus pipeline end to end."""

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    write_tables,
)
from tests.support import collect_sorted_rows
from wardscore.llm.mixing import plan_mix, round_robin_schedule, word_count
from wardscore.llm.queries import read_table
from wardscore.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (
            doc_id,
            generate_text(doc_id, 100 + doc_id),
            None,
            ["a", "b", None][doc_id % 3],
        )
        for doc_id in range(30)
    ]
    clean += [
        (30, generate_text("long", 30_000), "en", "a"),
        (None, generate_text("no ID", 80), "en", "b"),
    ]
    duplicates = [clean[0], (41, replace_words(clean[1][1], 50), "en", "a")]
    contaminated = [
        (50, f"{generate_text(50, 60)} {generate_text('item', 20)}", "en", "a")
    ]
    low_quality = list(enumerate(EDGE_CASE_TEXTS, 60))
    data_dir = write_tables(
        tmp_path,
        documents=clean + duplicates + contaminated + low_quality,
        benchmark=[(1, generate_text("item", 20))],
    )

    results = [
        read_table(spark, data_dir, "documents").selectExpr(
            "*", "0 AS kept", "0 AS row", "0 AS position"
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    input_df, filtered_df, deduplicated_df, decontaminated_df, mixed_df, tokens_df = (
        results
    )

    assert all(
        df.dtypes == input_df.dtypes
        for df in (filtered_df, deduplicated_df, decontaminated_df, mixed_df)
    )
    assert (filtered_df.count(), deduplicated_df.count()) == (
        len(clean + duplicates + contaminated),
        len(clean + contaminated),
    )
    assert (
        collect_sorted_rows(decontaminated_df, "doc_id", "text", "lang", "source")
        == clean
    )
    plan = plan_mix(
        decontaminated_df, round_robin_schedule(decontaminated_df), word_count()
    )
    curriculum = collect_sorted_rows(plan.selectExpr("explode(positions)", "doc_id"))
    assert len(curriculum) == mixed_df.count() > len(clean)
    assert [
        doc_id for _, doc_id in collect_sorted_rows(tokens_df, "start", "doc_id")
    ] == [doc_id for _, doc_id in curriculum]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (result.columns, result.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
