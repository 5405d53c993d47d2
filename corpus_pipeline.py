"""Pipeline from raw documents to training batches: quality filtering, line dedup, near-dedup, mixing and packing.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Every stage except the last
preserves its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.corpus import read_corpus, store
from tallyloom.llm.fuzzy_lines import find_repeated_lines
from tallyloom.llm.mixing import plan_standard_mix
from tallyloom.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from tallyloom.llm.packing import plan_batches
from tallyloom.llm.quality import review_quality
from tallyloom.llm.tokenizer import Tokenizer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or left with too little text.

    Null and empty texts count as short, and null sources are grouped as one source. Duplicate rows are counted once
    and get the same result. Texts are never truncated, and empty input produces empty output.
    """
    return review_quality(docs).kept()


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of similar lines (by id, nulls last) and drop documents with no words left.

    A near-duplicate that would be reduced to a fragment keeps the lines it shares with its original, so the next stage
    can detect and drop it. Null and empty texts are dropped, and duplicate rows are reduced to one. Lines are compared
    without truncation, and empty input produces empty output.
    """
    return find_repeated_lines(docs, spare=NearDuplicateConfig()).remaining()


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Null and empty texts form one cluster, and duplicate rows are reduced to one. Texts are compared without
    truncation, and empty input produces empty output.
    """
    return find_near_duplicates(docs, NearDuplicateConfig()).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents according to the standard mix, with one shuffled partition per shard.

    A document sampled twice produces two rows. Each source is within half a document of its target, regardless of
    document length. Null and empty texts are never sampled, null sources are grouped as one source, duplicate rows are
    treated as separate documents, and empty input produces empty output.
    """
    return plan_standard_mix(docs).whole().documents()


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row into length-bucketed batches and return one row per sequence.

    Long texts span multiple sequences, and null or empty texts produce none. Duplicate rows and null ids are packed
    like any other row, ties on length are broken by a seeded hash, and empty input produces empty output.
    """
    return plan_batches(docs, Tokenizer.load()).sequences()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet and reading it back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
