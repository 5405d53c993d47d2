"""Quality filters: remove per-host boilerplate lines and reject short, repetitive or mostly boilerplate documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import join_documents, row_key, store, unpack_documents
from tallyloom.llm.expressions import (
    NON_SPACE,
    let,
    split_lines,
    select_lines,
    split_words,
)
from tallyloom.operators.joins import join_aggregate

WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for quality filtering and boilerplate detection.

    A line is boilerplate for a host if its document frequency exceeds both ``line_documents`` and the ``line_share``
    fraction of the host's documents. Above ``max_line_documents`` it is boilerplate regardless of host size. A document
    is rejected if removing boilerplate leaves fewer than ``min_words`` words, or less than ``min_share_left`` of its
    original word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    line_documents: int = 4
    line_share: float = 0.002
    min_share_left: float = 0.2
    max_line_documents: int = 100


@dataclass(frozen=True)
class QualityReview:
    """Results of running ``review_quality`` on ``docs``."""

    docs: DataFrame
    judged: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, quality metrics, removal counts, ``base_failed`` and ``kept`` for each input row."""
        return self.judged.select("key.doc_id", "*").drop("key", "removed")

    def kept(self) -> DataFrame:
        """Return the documents that pass the filters, with all columns preserved and boilerplate lines removed."""
        passed = join_documents(
            self.docs, self.judged.filter("kept").select("key", "removed")
        )

        def get_retained_indices(lines: Column) -> Column:
            return F.array_except(F.transform(lines, lambda _, i: i), "removed")

        cleaned_text = select_lines(F.col("doc.text"), get_retained_indices)
        return unpack_documents(
            passed,
            text=F.when(F.size("removed") > 0, cleaned_text).otherwise(
                F.col("doc.text")
            ),
        )


def review_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> QualityReview:
    """Compute metrics and evaluate quality rules for each row of ``docs`` (``doc_id``, ``text`` and ``host_col``).

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a 5-gram that occurs more than once in the text).
    ``base_failed`` is true if a document has too few words or too many repeated words.

    Boilerplate detection normalizes case, whitespace and numbers. Documents with identical text, including duplicate
    rows, count once so that copies of an article do not make it boilerplate. Blank lines are always retained. Null
    texts have no words and therefore fail, and rows with a null host are grouped as one host. Texts are never
    truncated, other columns are preserved, and empty input produces an empty result.
    """
    metrics = store(_compute_metrics(docs, host_col), "quality-measures")
    lines = metrics.select(
        "row", "host", "text_hash", F.posexplode("lines").alias("position", "line")
    )
    lines = lines.select("row", "host", "text_hash", "position", "line.*").filter(
        "words > 0"
    )

    boilerplate = store(_find_boilerplate_lines(metrics, lines, limits), "boilerplate")
    removals = lines.join(boilerplate, "line_hash", "left_semi").groupBy("row")
    removals = removals.agg(
        F.collect_list("position").alias("removed"),
        F.sum("words").alias("removed_words"),
    )
    doc_stats = metrics.join(removals, "row", "left").drop(
        "row", "host", "text_hash", "lines"
    )
    doc_stats = doc_stats.fillna({"removed_words": 0}).withColumn(
        "removed", F.coalesce("removed", F.array())
    )

    word_count = F.col("n_words")
    remaining_words = F.col("n_words") - F.col("removed_words")
    base_failed = (word_count < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * word_count
    )
    too_few_remaining = (remaining_words < limits.min_words) | (
        remaining_words < limits.min_share_left * word_count
    )
    result_cols = {
        "removed_lines": F.size("removed").cast("bigint"),
        "base_failed": base_failed,
    }
    return QualityReview(
        docs,
        doc_stats.withColumns(
            {**result_cols, "kept": ~base_failed & ~too_few_remaining}
        ),
    )


def _compute_metrics(docs: DataFrame, host_col: str) -> DataFrame:
    texts = docs.select(
        row_key(docs),
        F.col(host_col).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    tokenized = texts.withColumns(
        {"words": split_words(F.col("text")), "lines": split_lines(F.col("text"))}
    )

    def fingerprint_line(words: Column) -> Column:
        normalized = F.regexp_replace(F.lower(F.array_join(words, " ")), "[0-9]+", "0")
        return F.struct(
            F.xxhash64("host", normalized).alias("line_hash"),
            F.size(words).alias("words"),
        )

    non_blank_lines = F.filter("lines", lambda line: line.rlike(NON_SPACE))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
    }
    return tokenized.select(
        "key",
        F.monotonically_increasing_id().alias("row"),
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.transform(
            "lines", lambda line: let(split_words(line), fingerprint_line)
        ).alias("lines"),
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        strides = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), F.get(starts, i + 1) - start),
        )
        return F.aggregate(strides, F.lit(0), lambda total, stride: total + stride)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)


def _find_boilerplate_lines(
    metrics: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    host_doc_counts = metrics.groupBy("host").agg(
        F.count_distinct("text_hash").alias("host_documents")
    )
    line_doc_counts = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("text_hash").alias("documents")
    )
    min_threshold = min(limits.line_documents, limits.max_line_documents)
    frequent_lines = join_aggregate(
        line_doc_counts.filter(F.col("documents") > min_threshold),
        host_doc_counts,
        ["host"],
    )
    host_threshold = F.least(
        limits.line_share * F.col("host_documents"), F.lit(limits.max_line_documents)
    )
    return frequent_lines.filter(F.col("documents") > host_threshold).select(
        "line_hash"
    )
