"""Exact and fuzzy line deduplication, using SimHash blocking to find candidates and edit similarity to verify them.

Lines are joined on SimHash blocks: by the pigeonhole principle, close fingerprints share at least one. Blocks long
enough to separate unrelated lines miss pairs at a similarity of 0.8, where a quarter of the bits may differ. To cover
these pairs, lines are also joined on their rarest word trigrams, which produces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import (
    prefilter_documents,
    join_documents,
    row_key,
    store,
    store_result,
    unpack_documents,
)
from tallyloom.llm.expressions import let, split_lines
from tallyloom.llm.line_candidates import (
    bundle_keys,
    merged_candidate_groups,
    pack_keys,
    packed_keys_type,
    sketched_waves,
)
from tallyloom.llm.line_filters import (
    frequencies_from_counts,
    edit_judge,
    signatures,
    sketch_judge,
    compute_sketches,
)
from tallyloom.llm.near_duplicates import NearDuplicateConfig, are_near_duplicates
from tallyloom.llm.simhash import BLOCKS, block_keys, compute_simhashes
from tallyloom.llm.verification import SimilarityConfig, find_similar_clusters
from tallyloom.llm.word_counts import count_corpus_ngrams
from tallyloom.llm.words import PlainWords, slice_texts, split_batches, expand_counts
from tallyloom.operators.joins import join_aggregate, prefilter
from tallyloom.sources.scratch import discard_snapshot

_WORDED = r"[\p{L}\p{N}]"
_KEY_WAVES = 3


@dataclass(frozen=True)
class RepeatedLines:
    """Line deduplication result. ``kept`` lists the line positions to ``keep`` for each document that retains any."""

    docs: DataFrame
    kept: DataFrame

    def remaining(self) -> DataFrame:
        """Return documents that retain at least one line, with their original columns and deduplicated ``text``."""
        return unpack_documents(
            join_documents(self.docs, self.kept), text=_deduplicated_text()
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, deduplicated ``text``, ``lines_kept`` and ``lines_removed`` for each input row."""
        keyed = self.docs.select(row_key(self.docs), "text")
        doc_counts = keyed.groupBy("key").agg(
            F.struct(F.first("text").alias("text")).alias("doc"),
            F.count("*").alias("n"),
        )
        rows = doc_counts.join(self.kept, "key", "left").withColumn(
            "copy", F.expr("explode(sequence(1, n))")
        )
        rows = rows.withColumn(
            "keep", F.expr("IF(copy = 1 AND keep IS NOT NULL, keep, array())")
        )
        # Skip splitting the text when all of its lines are retained.
        needs_split = F.expr(
            "octet_length(substring_index(doc.text, '\\n', size(keep))) < octet_length(doc.text)"
        )
        rows = rows.withColumn(
            "lines", F.when(needs_split, split_lines(F.col("doc.text")))
        )
        rows = rows.withColumn("blank", _non_alphanumeric_positions(F.col("lines")))
        num_removed = F.when(
            F.col("lines").isNotNull(),
            F.size("lines") - F.size("blank") - F.size("keep"),
        ).otherwise(0)
        with_counts = rows.withColumns(
            {"lines_kept": F.size("keep"), "lines_removed": num_removed}
        )
        text = F.when(
            F.col("lines_removed") > 0,
            _join_retained_lines(F.col("lines"), F.col("blank")),
        ).otherwise(F.col("doc.text"))
        return with_counts.select(
            "key.doc_id", text.alias("text"), "lines_kept", "lines_removed"
        )


def find_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    spare: NearDuplicateConfig | None = None,
) -> RepeatedLines:
    """Keep the first occurrence, by ``doc_id`` and position, in each connected component of similar lines in ``docs``.

    Lines are compared as word sequences, ignoring case and punctuation. Identical lines always share a component.
    Distinct lines are linked if their edit similarity (1 - word edit distance / word count of the longer line) is at
    least ``min_similarity``, which must be in (0, 1]. The components match those of an all-pairs comparison.

    Removing only some lines from a near-duplicate document leaves a fragment that no longer matches the original. If
    document-level near-deduplication runs afterwards, pass its config as ``spare``. A document that loses at least 10%
    of its words, but not all, to a single other document then has those lines restored, provided that this makes it a
    near-duplicate of the other document's deduplicated text.

    Lines without a letter or digit are retained and not counted. Null text stays null, null ids sort last, and extra
    copies of a row lose all their lines. Texts have no length limit, other columns are unchanged, and empty input
    produces an empty result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    return RepeatedLines(
        docs,
        store_result(
            partial(_select_lines_to_keep, docs, min_similarity, spare), "kept-lines"
        ),
    )


def _select_lines_to_keep(
    docs: DataFrame, least: float, spare: NearDuplicateConfig | None
) -> DataFrame:
    fingerprints = store(_fingerprint_lines(docs, least), "lines", dictionaries=False)
    candidate_groups, lines = merged_candidate_groups(
        fingerprints, least
    ), fingerprints.filter("worded")
    first_occurrence = F.min(
        F.struct(F.col("key.doc_id").isNull(), "key", "position", "sketch")
    ).alias("first")
    distinct_lines = (
        lines.groupBy("node")
        .agg(first_occurrence)
        .select("node", "first.*")
        .drop("col1")
    )
    distinct_lines = store(distinct_lines, "distinct-lines", dictionaries=False)
    occurrences = spare and store(
        lines.select("key", "position", "node", "words"), "occurrences"
    )
    total_words = lines.agg(F.sum("words")).first()[0] or 0
    discard_snapshot(fingerprints)

    # A budget of two bytes per word is about a third of the corpus text size.
    candidates = sketched_waves(candidate_groups, distinct_lines, room=2 * total_words)
    verifiers = (
        partial(verifier, least=least) for verifier in (sketch_judge, edit_judge)
    )
    similarity_config = SimilarityConfig(
        *verifiers, lambda texts: PlainWords.split(texts).bags(), least, least
    )
    locations = candidate_locations = distinct_lines.drop("sketch")

    def fetch_line_text(nodes: DataFrame) -> DataFrame:
        nonlocal candidate_locations
        candidate_locations = store(
            nodes.join(prefilter(locations, "node", nodes), "node"),
            "suspect-places",
            dictionaries=False,
        )
        return _attach_line_text(docs, candidate_locations)

    clusters = find_similar_clusters(candidates, fetch_line_text, similarity_config)
    clusters = store(
        clusters.join(candidate_locations, "node"), "linked-lines", dictionaries=False
    )
    canonical_line = F.min(
        F.struct(F.col("key.doc_id").isNull(), "key", "position", "node")
    ).alias("winner")
    duplicates = join_aggregate(
        clusters, clusters.groupBy("group").agg(canonical_line), ["group"]
    ).filter("node != winner.node")
    retained = _remaining_positions(locations, duplicates)
    if spare is None:
        return retained
    line_owners = locations.join(duplicates.select("node", "winner"), "node", "left")
    line_owners = line_owners.selectExpr("node", "coalesce(winner.key, key) AS owner")
    return _restore_near_duplicate_lines(
        docs,
        store(retained, "kept-lines"),
        join_aggregate(occurrences, line_owners, ["node"]),
        spare,
    )


def _remaining_positions(places: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the positions in ``places`` but not in ``duplicates`` as ``keep``, for each ``key`` that has any."""
    # Bitmaps are much cheaper to merge than lists. With XOR, each position sets its bit and a duplicate clears it.
    positions = (
        places.select("key", "position")
        .union(duplicates.select("key", "position"))
        .repartition("key")
    )
    bitmaps = positions.groupBy("key", F.expr("position & -64 AS start"))
    bitmaps = bitmaps.agg(
        F.expr("bit_xor(shiftleft(1L, position & 63)) AS bits"),
        F.expr("max(position) AS stop"),
    )
    keep_col = F.expr(
        "flatten(collect_list(filter(sequence(start, stop), at -> bit_get(bits, at - start) = 1))) AS keep"
    )
    return bitmaps.filter("bits != 0").groupBy("key").agg(keep_col)


def _commonness(docs: DataFrame) -> np.ndarray:
    """Compute the corpus-wide frequencies of words and common n-grams in ``docs``."""
    return frequencies_from_counts(count_corpus_ngrams(docs))


def _fingerprint_lines(docs: DataFrame, least: float) -> DataFrame:
    """Return the location, word hash (``node``) and ``sketch`` of each line with a letter or digit (``worded``).

    The join ``keys`` are packed into a few rows, which are retained even if they contain no words.
    """
    frequencies = _commonness(docs)

    def compute_fingerprints(lines: pa.Array) -> dict[str, pa.Array]:
        words = PlainWords.split(lines)
        simhash_keys = block_keys(compute_simhashes(words.pairs, words.lengths + 1))
        rare_trigrams = signatures(words, frequencies, least)
        offsets = rare_trigrams.offsets.to_numpy()
        join_keys = np.insert(
            rare_trigrams.values.to_numpy(),
            np.repeat(offsets[:-1], BLOCKS),
            simhash_keys.ravel(),
        )
        has_ascii_alnum = pc.match_substring_regex(lines, "[0-9A-Za-z]")
        nodes = pa.array(words.digests())
        lengths = pa.array(words.lengths, pa.int32())
        packed_keys = pack_keys(
            join_keys, offsets + BLOCKS * np.arange(len(offsets)), _KEY_WAVES
        )
        return {
            "node": nodes,
            "words": lengths,
            "sketch": compute_sketches(words),
            "keys": bundle_keys(nodes, lengths, packed_keys),
            "n_keys": pa.array(np.diff(offsets) + BLOCKS, pa.int32()),
            # Defer non-ASCII letter detection to Spark, for consistency with the line removal step.
            "unsure": lines.take(
                pc.if_else(has_ascii_alnum, None, np.arange(len(lines)))
            ),
        }

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            doc_lines = pc.split_pattern(
                batch["text"].cast(pa.string()).fill_null(""), "\n"
            )
            doc_idx, position = expand_counts(doc_lines.value_lengths().to_numpy())
            locations = {
                "key": batch["key"].take(doc_idx),
                "position": position.astype(np.int32),
            }
            lines = doc_lines.flatten()
            for chunk in slice_texts(lines):
                yield pa.record_batch(
                    {name: values[chunk] for name, values in locations.items()}
                    | compute_fingerprints(lines[chunk])
                )

    keyed = docs.select(row_key(docs), "text")
    fields_ddl = f"position int, node bigint, words int, sketch binary, keys {packed_keys_type(_KEY_WAVES)}, n_keys int"
    fingerprints = keyed.mapInArrow(
        fingerprint_batches, f"key {keyed.dtypes[0][1]}, {fields_ddl}, unsure string"
    )
    fingerprints = fingerprints.withColumn(
        "worded", F.col("unsure").isNull() | F.col("unsure").rlike(_WORDED)
    )
    return fingerprints.filter("worded OR keys IS NOT NULL").drop("unsure")


def _attach_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Fetch each line's text as ``payload``, splitting each document only once for all its requested lines."""
    requested = lines.groupBy("key").agg(
        F.collect_list(F.struct("node", "position")).alias("wanted")
    )

    def attach_payloads(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField("payload", doc_lines[line["position"]]),
        )

    requested = store(requested, "wanted-lines")
    matched_docs = (
        prefilter_documents(docs, requested)
        .select(row_key(docs), "text")
        .join(requested, "key")
    )
    return (
        matched_docs.select(F.inline(let(split_lines(F.col("text")), attach_payloads)))
        .drop("position")
        .distinct()
    )


def _restore_near_duplicate_lines(
    docs: DataFrame, kept: DataFrame, lines: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Restore removed ``lines`` to ``kept`` if their document is a near-duplicate of their ``owner`` document."""
    overlaps = lines.groupBy("key", "owner").agg(
        F.sum("words").alias("words"), F.collect_set("position").alias("lost")
    )
    max_overlap = F.expr(
        "max(struct(words, owner, lost)) FILTER (WHERE owner != key) AS loss"
    )
    top_overlaps = (
        overlaps.groupBy("key")
        .agg(max_overlap, F.sum("words").alias("words"))
        .filter("10 * loss.words >= words")
    )
    restored = top_overlaps.join(kept, "key").select(
        "key", "loss.owner", F.concat("keep", "loss.lost").alias("keep")
    )
    restored = store(restored, "restored-lines")
    candidates = join_documents(prefilter_documents(docs, restored), restored)
    candidates = candidates.select(
        "key", "keep", "owner", _deduplicated_text().alias("copy")
    )
    owners = store(
        kept.join(restored.selectExpr("owner AS key"), "key", "left_semi"), "owners"
    )
    originals = join_documents(prefilter_documents(docs, owners), owners)
    originals = originals.select(
        F.col("key").alias("owner"), _deduplicated_text().alias("original")
    )
    near_duplicates = join_aggregate(candidates, originals, ["owner"]).filter(
        are_near_duplicates("copy", "original", likeness)
    )
    merged = kept.join(
        near_duplicates.selectExpr("key", "keep AS restored"), "key", "left"
    )
    return merged.select("key", F.coalesce("restored", "keep").alias("keep"))


def _deduplicated_text() -> Column:
    return let(
        split_lines(F.col("doc.text")),
        lambda lines: _join_retained_lines(lines, _non_alphanumeric_positions(lines)),
    )


def _non_alphanumeric_positions(lines: Column) -> Column:
    """Return the positions of lines that contain no letter or digit."""

    def has_alphanumeric(line: Column) -> Column:
        # Regex matching decodes its entire input, so check a short prefix first, which nearly always matches.
        return line.substr(1, 4).rlike(_WORDED) | line.rlike(_WORDED)

    return F.array_compact(
        F.transform(lines, lambda line, i: F.when(~has_alphanumeric(line), i))
    )


def _join_retained_lines(lines: Column, non_alnum_positions: Column) -> Column:
    return F.array_join(
        F.transform(
            F.sort_array(F.concat("keep", non_alnum_positions)), lambda i: lines[i]
        ),
        "\n",
    )
