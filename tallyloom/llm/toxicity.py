"""Toxicity scoring with two character-level Kneser-Ney models, trained on toxic and ordinary documents respectively.

Both predict each character of a word from the previous five, so an unseen variant of a known insult scores like the
original. Both back off to the same continuation counts, pooled across classes. An n-gram has class-specific counts
only if it is significantly more frequent in toxic documents; otherwise both models use the pooled count. Rare words,
whose noise would otherwise mask a few insults, therefore cancel out of the likelihood ratio, which can be stored as
a table with a few rows per distinctive n-gram.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.corpus import store, unpack_documents
from tallyloom.llm.expressions import uniform
from tallyloom.llm.logistic import Sigmoid
from tallyloom.llm.words import (
    Words,
    letters_and_digits,
    make_text_udf,
    slice_texts,
    rolling_hashes,
)
from tallyloom.operators.joins import join_aggregate

ORDER = 6
DISCOUNT = 0.75
MAX_BROADCAST_LABELS = 1_000_000
MAX_BROADCAST_TERMS = 250_000

_WORD_START = " " * (ORDER - 1)
_CALIBRATION_SHARE = 0.25
# Per-word log-likelihood ratios are calibrated on a scale that is linear up to about this value and logarithmic above.
_SMALL_RATIO = 0.02


@dataclass(frozen=True)
class NgramThresholds:
    """Thresholds an n-gram must meet to get class-specific counts.

    It must be at least ``min_lift`` times as frequent in toxic documents, with a G-statistic of at least
    ``min_significance`` (15 is roughly p = 0.0001). All qualifying n-grams are kept, so the models grow with the corpus.
    """

    min_lift: float = 4.0
    min_significance: float = 15.0


@dataclass(frozen=True)
class LikelihoodRatio:
    """log P(character | context, toxic) - log P(character | context, ordinary), as the sum of two terms.

    ``terms`` maps each ``piece`` (an n-gram or its context) to its ``term``. Missing pieces contribute 0.
    """

    terms: DataFrame

    def rate(
        self, docs: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS
    ) -> DataFrame:
        """Add or replace ``log_ratio``: the mean log-likelihood ratio per word of ``text``, or 0 if it has no words.

        Up to ``max_broadcast_terms`` terms are broadcast. Larger tables are joined to the words, with the same result.
        """
        if self.terms.count() > max_broadcast_terms:
            return _score_by_join(docs, self.terms)
        return docs.withColumn(
            "log_ratio", _score_by_lookup(F.col("text"), dict(self.terms.collect()))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The likelihood ratio of the two language models and its probability calibration."""

    ratio: LikelihoodRatio
    calibration: Sigmoid

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``log_ratio`` (the mean per word of ``text``) and ``score``, the probability of being toxic.

        Every row, including duplicates, is scored independently on its full text. Null and empty texts have a log
        ratio of 0. Other columns are preserved, and empty input produces empty output.
        """
        return self.ratio.rate(docs).withColumn(
            "score", self.calibration(_asinh_scale(F.col("log_ratio")))
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, thresholds: NgramThresholds = NgramThresholds()
) -> ToxicityModel:
    """Train on every row of ``docs`` (``doc_id``, ``text``) labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Words are counted once per document and n-grams once per word, so repetition adds no weight. The calibration is
    fitted on a 25% holdout scored by models trained on the other 75%. The final models are trained on all examples.

    Null ids and labels are skipped, and a document with conflicting labels is treated as toxic. With a single class,
    every text gets that class's smoothed prior. With no labels, every score is near 0.
    """
    labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic) > 0) AS toxic"))
    )
    labels = store(labels, "labels")
    labels = F.broadcast(labels) if labels.count() <= MAX_BROADCAST_LABELS else labels
    # Split by text so duplicate documents cannot leak between the training and calibration sets.
    examples = (
        docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")
    )
    examples = examples.withColumn("calibrates", uniform("text") < _CALIBRATION_SHARE)
    counts = store(_count_ngrams(examples), "gram-counts")

    initial_model = fit_likelihood_ratio(counts.filter("NOT calibrates"), thresholds)
    scored_holdout = initial_model.rate(examples.filter("calibrates"))
    histogram = sorted(
        scored_holdout.groupBy(F.round(_asinh_scale(F.col("log_ratio")), 2), "toxic")
        .count()
        .collect()
    )
    calibration = (
        Sigmoid.fit(*np.array(histogram).T)
        if histogram
        else Sigmoid(slope=2.0, intercept=-4.0)
    )
    pooled_counts = counts.groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    return ToxicityModel(
        fit_likelihood_ratio(store(pooled_counts, "pooled-counts"), thresholds),
        calibration,
    )


def fit_likelihood_ratio(
    counts: DataFrame, thresholds: NgramThresholds
) -> LikelihoodRatio:
    """Fit both models from the ``toxic`` and ``ordinary`` counts per ``gram``, keeping only the terms that differ."""
    distinctive = store(
        _select_distinctive_ngrams(counts, thresholds), "distinctive-grams"
    )
    suffixes = join_aggregate(
        distinctive.select("*", _explode_suffixes(ORDER)),
        _compute_suffix_counts(counts),
        ["suffix"],
    )
    orders = F.sort_array(
        F.collect_list(F.struct(F.length("suffix"), "count", "total", "types"))
    )
    backoff_chains = suffixes.groupBy("gram", "toxic", "ordinary").agg(
        orders.alias("orders")
    )

    def smooth_count(
        count: Column, order_stats: Column, lower_order_prob: Column
    ) -> Column:
        return count - DISCOUNT + DISCOUNT * order_stats["types"] * lower_order_prob

    def interpolate(lower_order_prob: Column, order_stats: Column) -> Column:
        return (
            smooth_count(order_stats["count"], order_stats, lower_order_prob)
            / order_stats["total"]
        )

    lowest = F.col("orders")[0]
    highest = F.col("orders")[ORDER - 1]
    backoff = F.aggregate(
        F.slice("orders", 1, ORDER - 1), 1 / lowest["types"], interpolate
    )
    term = F.log(
        smooth_count(F.col("toxic"), highest, backoff)
        / smooth_count(F.col("ordinary"), highest, backoff)
    )
    ngram_terms = backoff_chains.withColumns(
        {"term": term, "count": highest["count"], "total": highest["total"]}
    )
    ngram_terms = store(ngram_terms.drop("orders"), "gram-terms")
    context_terms = ngram_terms.groupBy(_ngram_context("gram")).agg(
        F.expr(
            "ln((max(total) + sum(ordinary - count)) / (max(total) + sum(toxic - count)))"
        )
    )
    return LikelihoodRatio(
        ngram_terms.selectExpr("gram AS piece", "term").union(context_terms)
    )


def _score_by_lookup(text: Column, terms: Mapping[str, float]) -> Column:
    lookup_tables = [
        (width, *_build_hash_lookup(terms, width)) for width in (ORDER, ORDER - 1)
    ]

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, letters_and_digits)
        vocabulary, word_ids = _dictionary_encode(words)
        code_points = _code_points(
            _WORD_START
            + _WORD_START.join(vocabulary.to_numpy(zero_copy_only=False))
            + " "
        )
        word_ends = np.cumsum(len(_WORD_START) + pc.utf8_length(vocabulary).to_numpy())
        word_ratios = np.zeros(len(word_ends))
        for width, keys, values in lookup_tables:
            hashes = rolling_hashes(code_points, width)
            indices = np.minimum(keys.searchsorted(hashes), len(keys) - 1)
            hits = np.flatnonzero(keys[indices] == hashes)
            word_ratios += np.bincount(
                word_ends.searchsorted(hits, "right"),
                values[indices[hits]],
                len(word_ends),
            )
        totals = np.bincount(
            np.repeat(np.arange(len(texts)), words.lengths),
            word_ratios[word_ids],
            len(texts),
        )
        return pa.array(totals / np.maximum(words.lengths, 1))

    return make_text_udf(score_batch, "double")(text) if terms else F.lit(0.0)


def _score_by_join(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Score each distinct word once, then average the word scores for each distinct text."""

    def split_words(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, letters_and_digits)
        return pa.ListArray.from_arrays(words.offsets, words.spellings)

    digest = F.xxhash64("text").alias("digest")
    texts = docs.select(digest, "text").dropDuplicates(["digest"])
    occurrences = texts.select(
        "digest",
        F.explode(make_text_udf(split_words, "array<string>")("text")).alias("word"),
    )
    occurrences = store(occurrences.groupBy("digest", "word").count(), "word-uses")
    ngrams = (
        occurrences.select("word")
        .distinct()
        .withColumn("gram", F.explode(_char_ngrams("word")))
    )
    term_keys = ngrams.withColumn(
        "piece", F.explode(F.array("gram", _ngram_context("gram")))
    )
    word_ratios = (
        term_keys.join(terms, "piece").groupBy("word").agg(F.sum("term").alias("ratio"))
    )
    mean_ratios = join_aggregate(occurrences, word_ratios, ["word"], "left").groupBy(
        "digest"
    )
    mean_ratios = mean_ratios.agg(F.expr("sum(count * ratio) / sum(count) AS mean"))
    scored_docs = join_aggregate(
        docs.select(digest, F.struct("*").alias("doc")), mean_ratios, ["digest"], "left"
    )
    return unpack_documents(scored_docs, log_ratio=F.coalesce("mean", F.lit(0.0)))


def _count_ngrams(examples: DataFrame) -> DataFrame:
    class_sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
    partial_counts = examples.mapInArrow(
        _count_words, "word string, calibrates boolean, ordinary bigint, toxic bigint"
    )
    word_counts = partial_counts.groupBy("word", "calibrates").agg(*class_sums)
    ngrams = word_counts.withColumn(
        "gram", F.explode(F.array_distinct(_char_ngrams("word")))
    )
    return ngrams.groupBy("gram", "calibrates").agg(*class_sums)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of documents, yield every word's document frequency by class and calibration split."""
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        words = Words.split(examples["text"], letters_and_digits)
        vocabulary, word_ids = _dictionary_encode(words)
        size = len(vocabulary)
        doc_word_keys, _ = np.unique_counts(
            np.repeat(np.arange(len(examples)), words.lengths) << 32 | word_ids
        )
        strata = (
            2 * examples["calibrates"].to_numpy(zero_copy_only=False)
            + examples["toxic"].to_numpy()
        )
        counts = np.bincount(
            (doc_word_keys & (2**32 - 1)) * 4 + strata[doc_word_keys >> 32],
            minlength=4 * size,
        ).reshape(size, 2, 2)
        vocab_indices, calibrates = np.nonzero(counts.any(axis=2))
        ordinary, toxic = counts[vocab_indices, calibrates].T
        spellings = vocabulary.take(vocab_indices)
        yield pa.record_batch(
            {
                "word": spellings,
                "calibrates": calibrates > 0,
                "ordinary": ordinary,
                "toxic": toxic,
            }
        )


def _select_distinctive_ngrams(
    counts: DataFrame, thresholds: NgramThresholds
) -> DataFrame:
    """Return the n-grams that meet ``thresholds``, with each class's count scaled to the size of the full corpus."""
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not all(totals):
        return counts.select("gram", "toxic", "ordinary").filter(F.lit(False))
    pooled = F.col("toxic") + F.col("ordinary")
    toxic, ordinary = (
        F.col(name) * (sum(totals) / total)
        for name, total in zip(("toxic", "ordinary"), totals)
    )
    log_ratio = F.col("toxic") * F.log(toxic / pooled) + F.zeroifnull(
        F.col("ordinary") * F.log(ordinary / pooled)
    )
    distinctive = counts.filter(
        (toxic >= thresholds.min_lift * ordinary)
        & (2 * log_ratio >= thresholds.min_significance)
    )
    toxic, ordinary = (
        F.greatest(count, F.lit(DISCOUNT)) for count in (toxic, ordinary)
    )
    return distinctive.select("gram", toxic.alias("toxic"), ordinary.alias("ordinary"))


def _compute_suffix_counts(counts: DataFrame) -> DataFrame:
    """Return each n-gram ``suffix`` with its ``count``, and the ``total`` and number of ``types`` in its context.

    Full n-grams use their frequency. Shorter ones use their continuation count, the number of distinct preceding
    characters. Each context partition has at most one row per character of the alphabet.
    """
    suffixes = counts.select(_explode_suffixes(ORDER - 1)).distinct()
    continuations = suffixes.groupBy(F.substr("suffix", F.lit(2))).count()
    all_orders = counts.selectExpr("gram AS suffix", "toxic + ordinary AS count").union(
        continuations
    )
    with_context = all_orders.withColumn("context", _ngram_context("suffix"))
    window = Window.partitionBy("context")
    return with_context.withColumns(
        {"total": F.sum("count").over(window), "types": F.count("*").over(window)}
    )


def _char_ngrams(word: str) -> Column:
    """Return the n-grams ending at each character of ``word`` and at its trailing space."""
    return F.regexp_extract_all(
        F.concat(F.lit(_WORD_START), word, F.lit(" ")), F.lit(f"(?=(.{{{ORDER}}}))."), 1
    )


def _explode_suffixes(num_suffixes: int) -> Column:
    """Explode ``gram`` into its ``num_suffixes`` longest suffixes, including the full n-gram."""
    return F.expr(
        f"explode(transform(sequence(1, {num_suffixes}), at -> substr(gram, at))) AS suffix"
    )


def _ngram_context(gram: str) -> Column:
    return F.left(gram, F.length(gram) - 1)


def _asinh_scale(ratio: Column) -> Column:
    return F.asinh(ratio / _SMALL_RATIO)


def _dictionary_encode(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary of distinct words and each word's index in it."""
    encoded = words.spellings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _build_hash_lookup(
    terms: Mapping[str, float], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the n-grams of length ``width``, and their terms in the same order."""
    ngrams = [ngram for ngram in terms if len(ngram) == width]
    keys = rolling_hashes(_code_points("".join(ngrams)), width)[::width]
    sort_order = keys.argsort()
    return keys[sort_order], np.array([terms[ngram] for ngram in ngrams])[sort_order]
