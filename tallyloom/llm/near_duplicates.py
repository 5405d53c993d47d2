"""Near-duplicate detection: DartMinHash LSH finds candidates, and exact weighted Jaccard similarity verifies them."""

import math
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
from tallyloom.llm.dart_minhash import dart_signatures
from tallyloom.llm.line_candidates import (
    candidate_groups,
    pack_keys,
    packed_keys_type,
    node_tag,
)
from tallyloom.llm.linking import PairPredicate, hamming_judge
from tallyloom.llm.verification import SimilarityConfig, find_similar_clusters
from tallyloom.llm.words import (
    Bags,
    Words,
    to_binary_array,
    make_text_udf,
    splitmix64,
    slice_texts,
    rolling_hashes,
)
from tallyloom.operators.joins import join_aggregate


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Each text is a multiset of lowercase shingles of ``shingle_words`` words, weighted by frequency. Two texts match if
    their weighted Jaccard similarity is at least ``threshold``. The default bands have a false negative rate of three
    per million for pairs exactly at the default threshold, and a far lower rate above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5

    @property
    def max_sketch_bits(self) -> int:
        """Maximum sketch Hamming distance for a match: the mean at the threshold plus six standard deviations."""
        num_hashes = self.bands * self.band_rows
        mismatch_rate = 1 - self.threshold
        return math.ceil(
            num_hashes * mismatch_rate
            + 6 * math.sqrt(num_hashes * mismatch_rate * (1.5 - mismatch_rate))
        )


@dataclass(frozen=True)
class NearDuplicates:
    """Duplicate clusters found in ``docs`` by ``find_near_duplicates``."""

    docs: DataFrame
    members: DataFrame

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``class_size`` for each input row."""
        labelled = join_aggregate(self.members, self._leaders(), ["group"])
        return labelled.select(
            "key.doc_id", F.col("leader.doc_id").alias("class_id"), "class_size"
        )

    def survivors(self) -> DataFrame:
        """Return the document with the smallest id in each cluster, with all columns. Duplicate rows appear once."""
        return unpack_documents(
            join_documents(
                self.docs, self._leaders().select(F.col("leader").alias("key"))
            )
        )

    def _leaders(self) -> DataFrame:
        canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
        return self.members.groupBy("group").agg(
            canonical_key.alias("leader"), F.count("*").alias("class_size")
        )


def find_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> NearDuplicates:
    """Cluster the rows of ``docs`` (``doc_id``, ``text``) into connected components of near-duplicate pairs.

    Texts with identical words are deduplicated first, regardless of how many copies exist. Texts that share an LSH band
    and have similar sketches become candidates. Only candidates are fetched, once each, and compared exactly.

    Null, empty and blank texts form one cluster. A text shorter than a shingle matches only its exact duplicates.
    Repeated rows count as duplicates, and a null id represents a cluster only if it has no other id. Texts are never
    truncated, other columns are preserved, and empty input produces an empty result.
    """
    return NearDuplicates(
        docs, store_result(partial(_assign_clusters, docs, likeness), "class-members")
    )


def are_near_duplicates(
    left: Column | str,
    right: Column | str,
    likeness: NearDuplicateConfig = NearDuplicateConfig(),
) -> Column:
    """Return whether ``find_near_duplicates`` would directly match two non-blank texts."""

    @F.arrow_udf("boolean")
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        def compare_chunk(chunk: slice) -> np.ndarray:
            texts = pa.concat_arrays([left_texts[chunk], right_texts[chunk]])
            return _build_jaccard_matcher(texts, likeness)(
                *np.arange(len(texts)).reshape(2, -1)
            )

        return pa.array(
            np.concat(
                [
                    compare_chunk(chunk)
                    for chunk in slice_texts(
                        pc.binary_join_element_wise(left_texts, right_texts, "")
                    )
                ]
            )
        )

    return compare(left, right)


def _assign_clusters(docs: DataFrame, likeness: NearDuplicateConfig) -> DataFrame:
    signature_udf = make_text_udf(
        partial(_compute_signatures, likeness=likeness),
        f"struct<node: bigint, keys: {packed_keys_type()}, sketch: binary>",
    )
    signatures = store(
        docs.select(row_key(docs), signature_udf("text").alias("signed")).select(
            "key", "signed.*"
        ),
        "signatures",
    )
    distinct_signatures = store(
        signatures.filter("sketch IS NOT NULL").dropDuplicates(["node"]),
        "distinct-signatures",
    )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        candidate_keys = store(
            nodes.join(distinct_signatures.select("node", "key"), "node"),
            "wanted-texts",
        )
        candidate_texts = (
            prefilter_documents(docs, candidate_keys)
            .select(row_key(docs), "text")
            .join(candidate_keys, "key")
        )
        return candidate_texts.selectExpr("node", "text AS payload").dropDuplicates(
            ["node"]
        )

    similarity = SimilarityConfig(
        screen=partial(hamming_judge, max_bits=likeness.max_sketch_bits),
        judge=partial(_build_jaccard_matcher, likeness=likeness),
        bags=partial(_extract_shingles, likeness=likeness),
        share_of_larger=likeness.threshold,
        share_of_smaller=2 * likeness.threshold / (1 + likeness.threshold),
    )
    # Most band keys are unique to one text, so shuffle them without their sketches. No length filter is applied.
    groups = candidate_groups(
        distinct_signatures.withColumns(
            {"words": F.lit(1), "n_keys": F.lit(likeness.bands)}
        ),
        least=0,
    )
    candidates = groups.join(
        distinct_signatures.select(
            node_tag("node"), "node", F.col("sketch").alias("payload")
        ),
        "tag",
    ).drop("tag")
    clusters = find_similar_clusters([candidates], fetch_texts, similarity)
    return signatures.join(clusters, "node", "left").select(
        "key", F.coalesce("group", "node").alias("group")
    )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.split(texts, pc.utf8_lower)


def _extract_shingles(texts: pa.Array, likeness: NearDuplicateConfig) -> Bags:
    return _tokenize_lowercase(texts).shingles(likeness.shingle_words)


def _compute_signatures(texts: pa.Array, likeness: NearDuplicateConfig) -> pa.Array:
    """Compute each text's content hash, LSH band keys, and a sketch with two bits per MinHash value."""
    words = _tokenize_lowercase(texts)
    shingles = words.shingles(likeness.shingle_words)
    signatures = dart_signatures(
        shingles.elements,
        shingles.counts,
        shingles.offsets,
        likeness.bands * likeness.band_rows,
    )

    band_hashes = rolling_hashes(signatures.reshape(-1), likeness.band_rows)[
        :: likeness.band_rows
    ]
    band_keys = splitmix64(band_hashes) + np.tile(
        np.arange(likeness.bands, dtype=np.uint64), len(texts)
    )
    bits = np.hstack([signatures & 1, signatures >> 1 & 1]).astype(bool)
    sketches = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
    fields = {
        "node": pa.array(words.digests()),
        "keys": pack_keys(band_keys, likeness.bands * np.arange(len(texts) + 1)),
        "sketch": to_binary_array(sketches, missing=words.lengths == 0),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_jaccard_matcher(
    texts: pa.Array, likeness: NearDuplicateConfig
) -> PairPredicate:
    shingles = _extract_shingles(texts, likeness)
    sizes = shingles.sizes()
    shared_sizes = shingles.shared_sizes()

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_sizes = sizes[left] + sizes[right]
        overlaps = np.minimum(shared_sizes[left], shared_sizes[right])
        for pair in np.flatnonzero(
            overlaps / (total_sizes - overlaps) >= likeness.threshold
        ):
            overlaps[pair] = shingles.overlap(left[pair], right[pair])
        return overlaps / (total_sizes - overlaps) >= likeness.threshold

    return meets_threshold
