"""Test that corpus jobs with a SQL equivalent match DuckDB, and that the CLI exposes the corpus jobs."""

import pytest

from tallyloom.cli import build_parser
from tallyloom.llm import queries, sql
from tests.support import assert_matches_sql

EXPECTED = {
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.quality_verdicts: sql.QUALITY_VERDICTS,
    queries.benchmark_matches: sql.BENCHMARK_MATCHES,
    queries.passage_removals: sql.PASSAGE_REMOVALS,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_matches_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), EXPECTED[job], medium_dir)


def test_formatted_chat_digests_match_input(spark, medium_dir):
    audits_df = queries.chat_audits(spark, medium_dir)
    assert_matches_sql(
        audits_df.drop("formatted_chars", "valid", "complete"),
        sql.TURN_DIGESTS,
        medium_dir,
    )


def test_cli_parses_job_and_options():
    arguments = ["corpus", "toxicity-scores", "--data-dir", "in", "--threshold", "0.5"]
    options = build_parser({"corpus": queries}).parse_args(arguments)
    assert (options.job, options.threshold) == (queries.toxicity_scores, 0.5)
