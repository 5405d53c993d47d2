"""License detection: a paragraph classifier predicts license families, and template matching confirms them."""

import json
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import license_texts as texts
from tallyloom.llm.corpus import bounded_sample, row_key, store
from tallyloom.llm.expressions import NON_SPACE, let
from tallyloom.llm.logistic import Sigmoid, fit_multilabel_logistic

UNKNOWN = "unknown"
FAMILIES = list(texts.NAMES)

# Matches words and sentence-ending periods. Keeping the period as a token stops word pairs from spanning sentences.
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}]+|\.(?!{NON_SPACE})"
_STOP_WORDS = frozenset(
    "a all and any are at be for in is it of or the this to with".split()
)
_PASSAGE_KEY_COLUMNS = ("key", "paragraph", "last")
_VARIANTS_PER_TEXT = 20


@dataclass(frozen=True)
class LicenseModel:
    """One-vs-rest logistic regression that predicts license families from a paragraph's unigrams and bigrams.

    ``weights`` has one row per n-gram in ``grams`` and, like ``biases``, one column per family. ``calibration`` maps a
    family's logit to a probability. Paragraphs that match no family belong to the unknown class.
    """

    grams: list[str]
    weights: np.ndarray
    biases: np.ndarray
    calibration: Sigmoid

    def logits(self, paragraphs: Sequence[set[str]]) -> np.ndarray:
        """Return per-family logits for a small batch of paragraphs, each given as a set of n-grams."""
        return (
            _build_feature_matrix(paragraphs, self.grams) @ self.weights + self.biases
        )


def train_license_model(
    docs: DataFrame, max_background_docs: int = 1500, seed: int = 0
) -> LicenseModel:
    """Train the classifier on augmented license templates, sampling ``docs`` for the unknown class.

    One paragraph of any length from each of up to ``max_background_docs`` documents serves as a negative example.
    A fifth of all examples is held out of the regression to calibrate the families against the unknown class.
    """
    negations = [
        statement.format(negation, "")
        for statement in texts.STATEMENTS
        for negation in texts.DENIALS
    ]
    phrases = [
        *(text for _, text in TEMPLATES),
        *texts.GRANTS,
        *negations,
        *texts.OTHER_NAMES,
        *texts.HARD_NEGATIVES,
    ]
    vocabulary = sorted(set().union(*map(_extract_ngrams, phrases)))
    paragraphs, labels = build_training_set(
        _sample_background(docs, max_background_docs, vocabulary), seed
    )
    features = _build_feature_matrix(paragraphs, vocabulary)
    holdout_mask = np.arange(len(labels)) % 5 == 0
    weights, biases = fit_multilabel_logistic(
        features[~holdout_mask], labels[~holdout_mask], penalty=0.3, steps=200
    )
    logits = (features[holdout_mask] @ weights + biases).ravel()
    return LicenseModel(
        vocabulary,
        weights,
        biases,
        Sigmoid.fit(logits, labels[holdout_mask].ravel(), np.ones(len(logits))),
    )


def build_training_set(
    background: Sequence[set[str]], seed: int
) -> tuple[list[set[str]], np.ndarray]:
    """Return n-gram sets for ``background`` and synthetic paragraphs, with a binary label per family."""
    rng = random.Random(seed)
    paragraphs = list(background)
    labels = [[0] * len(FAMILIES)] * len(background)
    for families, notice in _generate_notices(rng):
        noise_ngrams = (
            rng.choice(background) if background and rng.random() < 0.4 else set()
        )
        paragraphs.append(
            _extract_ngrams(notice + rng.choice([".", ""])) | noise_ngrams
        )
        labels.append([family in families for family in FAMILIES])
    return paragraphs, np.array(labels, np.float32)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    paragraph_delimiter: str = "\n",
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect licenses in all paragraphs of ``docs`` (``doc_id``, ``text``), returning one row per input row.

    ``findings`` lists each family predicted for a paragraph with at least ``min_probability``. A finding holds the
    0-based ``paragraph``, the ``family``, its ``probability``, the family's closest ``template``, and ``similarity``,
    the fraction of that template's bigrams found in the paragraph. It is ``confirmed`` if the similarity is at least
    ``min_similarity``. Paragraphs that share only stop-word bigrams with the templates cannot be confirmed and are
    omitted.

    ``licenses`` lists the confirmed families alphabetically. ``license`` is the most probable one, with ties broken
    alphabetically, or "unknown" if there is none. "All rights reserved" counts only if nothing else is confirmed.

    To handle notices wrapped at any width, each paragraph is also extended with the following ones until the longest
    template would fit or a paragraph has no words. Findings confirmed only by an extended passage are reported under
    its first paragraph. Two words can be adjacent across a line break by chance, so these findings require a template
    of at least three words.

    ``paragraph_delimiter`` is a regular expression. Null and empty texts are labeled unknown, duplicate rows get
    identical results, and other columns are ignored. Paragraphs are never truncated, and empty input yields no rows.
    """
    keyed_docs = docs.select("doc_id", "text")
    keyed_docs = keyed_docs.select(row_key(keyed_docs), "text")
    passage_scores = _score_passages(keyed_docs, model, paragraph_delimiter)
    family_scores = passage_scores.select(
        *_PASSAGE_KEY_COLUMNS,
        "matches",
        F.posexplode("logits").alias("number", "logit"),
    )
    prediction_columns = {
        "family": F.lit(FAMILIES)[F.col("number")],
        "probability": model.calibration(F.col("logit")),
    }
    candidates = family_scores.withColumns(prediction_columns).filter(
        F.col("probability") >= min_probability
    )
    template_matches = candidates.select("*", F.inline(F.array(_closest_template())))

    is_confirmed = (F.col("similarity") >= min_similarity).alias("confirmed")
    finding = F.struct(
        "paragraph",
        "last",
        "family",
        "probability",
        "template",
        "similarity",
        is_confirmed,
    )
    deduplicated_findings = let(
        F.sort_array(F.collect_list(finding)), _drop_redundant_findings
    ).alias("findings")
    family_findings = template_matches.groupBy("key", "family").agg(
        deduplicated_findings
    )
    doc_findings = family_findings.groupBy("key").agg(
        F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings")
    )
    results = (
        keyed_docs.select("key")
        .join(doc_findings, "key", "left")
        .withColumn("findings", F.coalesce("findings", F.array()))
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    grants = F.filter(
        confirmed, lambda finding: finding["template"] != texts.RIGHTS_RESERVED_NOTICE
    )
    confirmed = F.when(F.size(grants) > 0, grants).otherwise(confirmed)
    top_family = F.array_min(
        F.transform(
            confirmed, lambda x: F.struct(-x["probability"], x["family"].alias("name"))
        )
    )
    return results.select(
        "key.doc_id",
        F.coalesce(top_family["name"], F.lit(UNKNOWN)).alias("license"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("licenses"),
        "findings",
    )


def _drop_redundant_findings(findings: Column) -> Column:
    """Drop multi-paragraph findings that add no new confirmation from one family's sorted ``findings``."""

    def should_keep(finding: Column, idx: Column) -> Column:
        def is_confirmed_subspan(other: Column) -> Column:
            is_subspan = (
                (other["paragraph"] >= finding["paragraph"])
                & (other["last"] <= finding["last"])
                & (other != finding)
            )
            return is_subspan & other["confirmed"]

        neighbors = F.slice(
            findings, F.greatest(idx, F.lit(1)), 2 * _MAX_TEMPLATE_WORDS + 2
        )
        return (finding["last"] == finding["paragraph"]) | (
            finding["confirmed"] & ~F.exists(neighbors, is_confirmed_subspan)
        )

    return F.transform(
        F.filter(findings, should_keep), lambda finding: finding.dropFields("last")
    )


def _candidate_passages(paragraphs: Column) -> Column:
    """Build passages (``paragraph``, ``last``, ``word``) from the ``paragraphs`` in which a cue bigram starts.

    Each such paragraph is returned on its own and, where possible, extended with the paragraphs that follow.
    """

    def build_passages(words: Column, idx: Column) -> Column:
        def extend_passage(passage: Column, offset: Column) -> Column:
            next_words = F.get(paragraphs, idx + offset)
            can_extend = (passage["last"] == idx + offset - 1) & (
                F.size(passage["word"]) - F.size(words) < _MAX_TEMPLATE_WORDS
            )
            extended = F.struct(
                start,
                (idx + offset).alias("last"),
                F.concat(passage["word"], next_words).alias("word"),
            )
            return F.when(can_extend & (F.size(next_words) > 0), extended).otherwise(
                passage
            )

        def is_cue_start(word: Column, word_idx: Column) -> Column:
            next_word = F.coalesce(
                F.get(words, word_idx + 1), F.get(F.get(paragraphs, idx + 1), 0)
            )
            return word.isin(_CUE_FIRST_WORDS) & F.concat(
                word, F.lit(" "), next_word
            ).isin(_CUE_BIGRAMS)

        start = idx.alias("paragraph")
        base_passage = F.struct(start, idx.alias("last"), words.alias("word"))
        merged_passage = F.aggregate(
            F.lit(list(range(1, _MAX_TEMPLATE_WORDS + 1))), base_passage, extend_passage
        )
        passages = F.concat(
            F.array(base_passage),
            F.filter(F.array(merged_passage), lambda x: x["last"] > idx),
        )
        return F.when(F.size(F.filter(words, is_cue_start)) > 0, passages)

    return F.flatten(F.array_compact(F.transform(paragraphs, build_passages)))


def _score_passages(
    keyed_docs: DataFrame, model: LicenseModel, paragraph_delimiter: str
) -> DataFrame:
    """Compute per-family ``logits`` and per-template similarities (``matches``) for each passage."""
    # Safe to broadcast: the vocabulary comes only from the built-in texts, so it does not grow with the corpus.
    vocabulary = F.broadcast(_build_vocabulary(keyed_docs.sparkSession, model))
    paragraph_tokens = F.transform(
        F.split("text", paragraph_delimiter), _tokenize_column
    )
    passages = keyed_docs.select(
        "key", F.inline(let(paragraph_tokens, _candidate_passages))
    )
    word_pairs = passages.withColumn("next", F.expr("slice(word, 2, size(word))"))
    word_pairs = word_pairs.select(
        *_PASSAGE_KEY_COLUMNS, F.inline(F.arrays_zip("word", "next"))
    )
    ngrams = word_pairs.selectExpr(
        *_PASSAGE_KEY_COLUMNS, "explode(array(word, concat(word, ' ', next))) AS gram"
    )
    # Shuffle only the few in-vocabulary n-grams per passage, and join the wide weight rows afterwards.
    grouped_ngrams = ngrams.join(vocabulary, "gram", "left_semi").groupBy(
        *_PASSAGE_KEY_COLUMNS
    )
    features = grouped_ngrams.agg(F.explode(F.collect_set("gram")).alias("gram")).join(
        vocabulary, "gram"
    )

    # Sum in fixed point (integer millionths) so the result does not depend on row order.
    logits = [
        F.sum(F.floor(F.col("weights")[i] * 1e6)) / 1e6 + bias
        for i, bias in enumerate(model.biases.tolist())
    ]
    similarities = [
        F.sum(F.col("in_templates")[i]) / len(bigrams)
        for i, bigrams in enumerate(_TEMPLATE_BIGRAMS)
    ]
    return features.groupBy(*_PASSAGE_KEY_COLUMNS).agg(
        F.array(*logits).alias("logits"), F.array(*similarities).alias("matches")
    )


def _build_vocabulary(spark: SparkSession, model: LicenseModel) -> DataFrame:
    """Build a lookup table of weights and template flags for n-grams that have a nonzero weight or are in a template."""
    rows = (
        {
            "gram": ngram,
            "weights": weights,
            "in_templates": [int(ngram in bigrams) for bigrams in _TEMPLATE_BIGRAMS],
        }
        for ngram, weights in zip(model.grams, model.weights.tolist())
    )
    rows_json = json.dumps(
        [row for row in rows if any(row["weights"]) or any(row["in_templates"])]
    )
    parsed = F.from_json(
        F.lit(rows_json),
        "array<struct<gram: string, weights: array<double>, in_templates: array<int>>>",
    )
    return store(spark.range(1).select(F.inline(parsed)), "license-vocabulary")


def _closest_template() -> Column:
    families, templates = (F.lit(list(values)) for values in zip(*TEMPLATES))

    def build_family_match(similarity: Column, idx: Column) -> Column:
        match = F.struct(
            similarity.alias("similarity"), templates[idx].alias("template")
        )
        is_eligible = (F.col("last") == F.col("paragraph")) | F.lit(
            [len(bigrams) > 1 for bigrams in _TEMPLATE_BIGRAMS]
        )[idx]
        return F.when((families[idx] == F.col("family")) & is_eligible, match)

    return F.array_max(F.transform("matches", build_family_match))


def _sample_background(
    docs: DataFrame, sample_size: int, vocabulary: list[str]
) -> list[set[str]]:
    """Return the in-vocabulary n-grams of one paragraph per sampled document.

    Paragraphs containing more than half of any template's bigrams are excluded.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    candidates = docs.select(
        "doc_id", lines[F.pmod(F.hash("doc_id"), F.size(lines))].alias("paragraph")
    )
    tokenized = bounded_sample(candidates, sample_size, "doc_id").select(
        _tokenize_column(F.col("paragraph")).alias("words")
    )
    ngrams = F.expr(
        "concat(words, transform(words, (word, at) -> concat(word, ' ', get(words, at + 1))))"
    )
    known_ngrams = tokenized.select(
        F.array_intersect(
            F.from_json(F.lit(json.dumps(vocabulary)), "array<string>"), ngrams
        )
    )
    paragraphs = (set(ngrams) for (ngrams,) in sorted(known_ngrams.collect()))
    return [
        ngrams
        for ngrams in paragraphs
        if all(
            2 * len(ngrams & bigrams) <= len(bigrams) for bigrams in _TEMPLATE_BIGRAMS
        )
    ]


def _generate_notices(rng: random.Random) -> Iterator[tuple[set[str], str]]:
    """Yield synthetic (families, text) training examples.

    These include single and dual grants, negated grants, names split across sentences, and sentences with word dropout.
    """

    def add_version(name: str) -> str:
        return name + rng.choice(texts.VERSIONS)

    def drop_random_words(sentence: str) -> str:
        words = sentence.split()
        return " ".join(
            word
            for word in words
            if len(words) < 8 or not word.islower() or rng.random() > 0.2
        )

    def label_texts(
        texts_by_family: Mapping[str, list[str]], unknown_texts: list[str]
    ) -> list[tuple[str, str]]:
        return [
            (family, text)
            for family, family_texts in {
                **texts_by_family,
                UNKNOWN: unknown_texts,
            }.items()
            for text in family_texts
        ]

    names = label_texts(texts.NAMES, texts.OTHER_NAMES)
    for family, name in sorted(names * _VARIANTS_PER_TEXT):
        (other_family, other_name), statement = rng.choice(names), rng.choice(
            texts.STATEMENTS
        )
        yield {family}, rng.choice(texts.GRANTS).format(add_version(name))
        yield rng.choice(
            [
                (
                    {family, other_family},
                    rng.choice(texts.DUAL_GRANTS).format(add_version(name), other_name),
                ),
                ({family}, statement.format("", add_version(name))),
                (set(), statement.format(rng.choice(texts.DENIALS), add_version(name))),
                (set(), ". ".join(_tokenize(name))),
            ]
        )
    for family, sentence in sorted(
        label_texts(texts.SENTENCES, texts.HARD_NEGATIVES) * _VARIANTS_PER_TEXT
    ):
        other_family, other_name = rng.choice(names)
        yield {family}, drop_random_words(sentence)
        if family != UNKNOWN:
            yield {
                family,
                other_family,
            }, f"{drop_random_words(sentence)}. {rng.choice(texts.GRANTS).format(other_name)}"
    # A single template word never indicates a license, so add each as a negative regardless of the corpus language.
    for word in sorted(
        {word for _, template in TEMPLATES for word in _tokenize(template)}
    ):
        yield set(), word


def _build_feature_matrix(
    paragraphs: Sequence[set[str]], vocabulary: list[str]
) -> np.ndarray:
    ngram_to_column = {ngram: column for column, ngram in enumerate(vocabulary)}
    features = np.zeros((len(paragraphs), len(vocabulary)), np.float32)
    for row, paragraph in enumerate(paragraphs):
        features[
            row,
            [ngram_to_column[ngram] for ngram in paragraph & ngram_to_column.keys()],
        ] = 1
    return features


def _tokenize_column(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    return regex.findall(_WORD_PATTERN, text.lower())


def _extract_bigrams(text: str) -> set[str]:
    return set(map(" ".join, pairwise(_tokenize(text))))


def _extract_ngrams(text: str) -> set[str]:
    return _extract_bigrams(text).union(_tokenize(text))


def _get_family_templates(family: str) -> list[str]:
    """Return a family's names and sentences. Two-word names also get a "the" variant so they can match across lines."""
    short_names = [
        name
        for name in texts.NAMES[family]
        if len(_tokenize(name)) == 2 and not name.startswith("The ")
    ]
    return [
        *texts.NAMES[family],
        *(f"the {name}" for name in short_names),
        *texts.SENTENCES.get(family, []),
    ]


TEMPLATES = [
    (family, text) for family in FAMILIES for text in _get_family_templates(family)
]

_TEMPLATE_BIGRAMS = [_extract_bigrams(text) for _, text in TEMPLATES]
_MAX_TEMPLATE_WORDS = max(len(_tokenize(text)) for _, text in TEMPLATES)
_CUE_BIGRAMS = sorted(
    {
        bigram
        for bigrams in _TEMPLATE_BIGRAMS
        for bigram in bigrams
        if not _STOP_WORDS.issuperset(bigram.split())
    }
)
_CUE_FIRST_WORDS = sorted({cue.split()[0] for cue in _CUE_BIGRAMS})
