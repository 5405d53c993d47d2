"""Corpus jobs that apply each operator to a full table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.chat import audit_examples, format_conversations
from tallyloom.llm.conversation_repair import plan_repairs
from tallyloom.llm.corpus import read_corpus
from tallyloom.llm.expressions import split_words
from tallyloom.llm.extraction import extract_main_text
from tallyloom.llm.fuzzy_lines import find_repeated_lines
from tallyloom.llm.lexical_search import search_documents
from tallyloom.llm.licenses import scan_licenses, train_license_model
from tallyloom.llm.mixing import plan_standard_mix
from tallyloom.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from tallyloom.llm.packing import plan_batches
from tallyloom.llm.quality import review_quality
from tallyloom.llm.repeated_passages import find_repeated_passages
from tallyloom.llm.tokenizer import Tokenizer
from tallyloom.llm.toxicity import train_toxicity_model
from tallyloom.llm.voronoi_search import top_inner_products


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families mentioned in each document, with the matching paragraphs as JSON."""
    docs = read_corpus(spark, data_dir, "documents")
    scanned = scan_licenses(docs, train_license_model(docs))
    return scanned.withColumns(
        {"licenses": F.array_join("licenses", ","), "findings": F.to_json("findings")}
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = NearDuplicateConfig.threshold
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(
        docs, NearDuplicateConfig(threshold=threshold)
    ).classes()


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity. A fixed quarter of the ids is held out of training to evaluate accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = train_toxicity_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a training example with loss flags, and report whether its turn order is valid."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def chat_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of the content parsed from each formatted conversation, for round-trip validation."""
    return audit_examples(formatted_chats(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant alternate."""
    return plan_repairs(read_corpus(spark, data_dir, "conversations")).turns()


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, the edits that repair them, and the edit cost."""
    return plan_repairs(read_corpus(spark, data_dir, "conversations")).findings()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    return find_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).report()


def trimmed_documents(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``window_words`` words that also occur in an earlier document."""
    return find_repeated_passages(
        read_corpus(spark, data_dir, "documents"), window_words
    ).trimmed()


def passage_removals(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Count the words that passage deduplication removes from each document, with a digest of the remaining words."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    report = (
        find_repeated_passages(docs, window_words)
        .report()
        .withColumn("kept", split_words(F.col("text")))
    )
    digest = "sha2(array_join(kept, ' '), 256) AS kept_sha256"
    return report.selectExpr(
        "doc_id", "size(kept) + n_removed AS n_words", "n_removed", digest
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by lexical relevance for each benchmark item."""
    return search_documents(
        read_corpus(spark, data_dir, "benchmark"),
        read_corpus(spark, data_dir, "documents"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard data mix."""
    return plan_standard_mix(read_corpus(spark, data_dir, "documents")).accounts()


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    Components are floored to multiples of 1/256, so scores are exact. Vectors with a non-finite component are excluded.
    """
    is_finite = "NOT isnan(x) AND abs(x) < double('inf')"
    quantized = f"transform(embedding, x -> IF({is_finite}, floor(256 * double(x)), NULL)) AS vector"
    vectors = read_corpus(spark, data_dir, "embeddings").selectExpr("vec_id", quantized)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the length bucket, batch and slot assigned to each token sequence in the documents."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return plan_batches(docs, Tokenizer.load(tokenizer_path)).sequences()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after per-source boilerplate removal."""
    return review_quality(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).verdicts()
