"""Test bucket boundaries against an exhaustive search, and check that tokens round-trip through batching."""

import base64
import os
from collections import Counter
from itertools import combinations

import numpy as np
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.corpus import read_corpus
from tallyloom.llm.packing import BatchingConfig, find_optimal_boundaries, plan_batches
from tallyloom.llm.queries import packed_sequences
from tallyloom.llm.tokenizer import Tokenizer
from tests.llm.support import documents, generate_text

# A synthetic vocabulary in which each byte is its own token.
BYTE_TOKENIZER = Tokenizer(
    b"\n".join(
        b"%s %d" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, max_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            count * min(end for end in boundaries if end >= length)
            for length, count in histogram.items()
        )

    actual = find_optimal_boundaries(
        *np.array(sorted(histogram.items())).T, max_buckets
    )
    candidates = (
        [*inner, max(histogram)]
        for size in range(max_buckets)
        for inner in combinations(histogram, size)
    )
    assert len(actual) <= max_buckets and count_padded_tokens(actual) == min(
        map(count_padded_tokens, candidates)
    )


def test_batches_preserve_all_tokens_and_respect_token_budget(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 17)) for doc_id in range(200)]
    rows += [
        (200, None),
        (None, "é😀"),
        (201, "twice"),
        (201, "twice"),
        (202, generate_text(0, 3000)),
    ]
    packing = plan_batches(
        documents(spark, rows),
        BYTE_TOKENIZER,
        BatchingConfig(max_length=64, token_budget=256, buckets=4),
    )
    batches = {batch.batch_id: batch for batch in packing.batches().collect()}
    assert sorted(batches) == list(range(len(batches)))

    chunks = Counter()
    for sequence in packing.sequences().collect():
        token_ids = batches[sequence.batch_id].input_ids[sequence.slot]
        assert len(token_ids) == packing.boundaries[sequence.bucket] and set(
            token_ids[sequence.n_tokens :]
        ) <= {256}
        chunks[
            sequence.doc_id, sequence.first_token, bytes(token_ids[: sequence.n_tokens])
        ] += 1
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert chunks == Counter(
        (doc_id, offset, data[offset : offset + 64])
        for doc_id, data in encoded
        for offset in range(0, len(data), 64)
    )

    spare_capacity = [
        (batch.bucket, 256 // packing.boundaries[batch.bucket] - len(batch.lengths))
        for batch in batches.values()
    ]
    partial_batch_buckets = [
        bucket for bucket, free_slots in spare_capacity if free_slots
    ]
    assert all(free_slots >= 0 for _, free_slots in spare_capacity) and len(
        partial_batch_buckets
    ) == len(set(partial_batch_buckets))


def test_long_character_runs_round_trip_with_real_vocabulary(spark):
    texts = [f"start{char * 2_000_000}end" for char in " \n"] + ["x" * 100_000]
    tokenizer = Tokenizer.load()
    packing = plan_batches(documents(spark, list(enumerate(texts))), tokenizer)
    sequences_df = (
        packing.sequences()
        .join(packing.batches(), "batch_id")
        .orderBy("doc_id", "first_token")
    )
    tokens = (
        sequences_df.selectExpr("slice(input_ids[slot], 1, n_tokens) AS ids")
        .toArrow()["ids"]
        .combine_chunks()
        .flatten()
    )
    token_bytes = [
        base64.b64decode(line.split()[0]) for line in tokenizer.rank_file.splitlines()
    ]
    assert (
        b"".join(token_bytes[token] for token in tokens.to_numpy().tolist())
        == "".join(texts).encode()
    )


def test_packed_token_counts_match_reference_tokenizer(spark, small_dir):
    encoder = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    docs = read_corpus(spark, small_dir, "documents").collect()
    token_counts_df = (
        packed_sequences(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        doc.doc_id: len(encoder.encode(doc.text)) for doc in docs if doc.text
    }


def test_handles_input_without_tokens(spark):
    for rows in ([], [(1, None), (2, "")]):
        packing = plan_batches(documents(spark, rows), BYTE_TOKENIZER)
        assert (
            packing.boundaries == []
            and packing.sequences().isEmpty()
            and packing.batches().isEmpty()
        )
