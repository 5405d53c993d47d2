"""Test that the output of each pipeline stage propagates to the next."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm.corpus import store
from tallyloom.llm.mixing import plan_standard_mix
from tests.llm.support import documents, replace_random_words, generate_text
from tests.support import collect_sorted_rows


def test_each_stage_removes_expected_content(spark):
    article = generate_text("article", 200)
    other_text = generate_text("other", 60)
    rewrapped = article.replace(" ", "\n", 40)
    rows = [
        (1, article),
        (2, None),
        (3, "spam " * 50),
        (4, article),
        (5, rewrapped),
        (6, f"{other_text}\n{article}"),
    ]
    rows += [
        (None, generate_text(0, 30), None),
        (7, generate_text(7, 30_000)),
        (7, generate_text(7, 30_000)),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("bigint"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = store(
            stage(spark, next(reversed(results.values()), docs_df), "unused"), name
        )

    def get_doc_ids(stage_name):
        return [
            doc_id for (doc_id,) in collect_sorted_rows(results[stage_name], "doc_id")
        ]

    assert get_doc_ids("quality_rules") == [None, 1, 4, 5, 6, 7, 7]
    assert get_doc_ids("line_dedup") == [None, 1, 5, 6, 7]
    assert get_doc_ids("near_dedup") == [None, 1, 6, 7]
    assert collect_sorted_rows(
        results["near_dedup"].filter("doc_id = 6"), "text", "n_chars"
    ) == [(other_text, len(other_text))]
    mixed_rows = collect_sorted_rows(results["mixing"], "doc_id", "text")
    assert set(mixed_rows) == set(
        collect_sorted_rows(results["near_dedup"], "doc_id", "text")
    )
    allocations = plan_standard_mix(results["near_dedup"]).accounts().collect()
    assert sum(row.taken for row in allocations) == pytest.approx(1.5 * 30_290, abs=1)
    assert Counter(get_doc_ids("mixing")) == {
        row.doc_id: int(row.taken / row.size + 0.5) for row in allocations
    }
    assert collect_sorted_rows(
        results.pop("packing").filter("first_token = 0"), "doc_id"
    ) == collect_sorted_rows(results["mixing"], "doc_id")
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results.values())


def test_near_duplicate_with_edited_short_lines_is_fully_removed(spark):
    lines = [generate_text(num_words, num_words) for num_words in range(10, 31)]
    edited_lines = [
        replace_random_words(line, i, i % 3) for i, line in enumerate(lines)
    ]
    docs_df = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, "unused"), name)
    assert set(collect_sorted_rows(docs_df, "doc_id")) == {(1,)}


def test_long_whitespace_run_passes_through_all_stages(spark):
    text = f"{generate_text(1, 20)}{' ' * 2_000_000}{generate_text(2, 20)}"
    docs_df = documents(spark, [(1, text)])
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, "unused"), name)
    assert 2 * 2_000_000 < docs_df.agg(F.sum("n_tokens")).first()[0] < 2 * len(text)


def test_pipeline_packs_most_input_documents(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir).collect()
    assert len({row.doc_id for row in sequences}) > 100
    assert len({(row.batch_id, row.slot) for row in sequences}) == len(sequences)


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, documents(spark, []), "unused").isEmpty()
