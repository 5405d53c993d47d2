"""Test fuzzy line deduplication against brute-force pairwise edit distances."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tallyloom.llm import fuzzy_lines, line_candidates, line_filters, linking
from tallyloom.llm.fuzzy_lines import find_repeated_lines
from tallyloom.llm.line_filters import (
    count_edits,
    signatures,
    sketch_judge,
    compute_sketches,
    within_edit_distance,
    batch_frequencies,
)
from tallyloom.llm.simhash import BITS, BLOCKS, block_keys, compute_simhashes
from tallyloom.llm.words import PlainWords, Words, letters_and_digits, split_batches
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_token != right_token),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def is_similar(left, right, least):
    return 1 - edit_distance(left, right) / max(len(left), len(right)) >= least - 1e-12


def apply_random_edits(words, num_edits, rng, vocabulary):
    """Return a copy of ``words`` after ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 1), (1, len(words) == 1)])
        position = rng.randint(0, len(words) - num_deleted)
        words[position : position + num_deleted] = rng.choices(
            vocabulary, k=num_inserted
        )
    return words


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(0, 9))
def test_bounded_edit_distance(left, right, limit):
    assert within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )
    assert (
        count_edits(left, right)
        == count_edits(left, right, band=limit + 1)
        == edit_distance(left, right)
    )


@pytest.mark.parametrize("least", [0.3, 0.5, 0.7, 0.8, 0.9])
def test_candidate_filters_have_no_false_negatives(least):
    rng, lines = random.Random(least), []
    for num_words in [*range(1, 31)] * 60 + [100, 300, 500]:
        vocabulary = generate_text(num_words, rng.choice([2, 10, 200])).split()
        original = rng.choices(vocabulary, k=num_words)
        edited = apply_random_edits(
            original, int(num_words * (1 - least)) + rng.randint(0, 2), rng, vocabulary
        )
        if original != edited and is_similar(original, edited, least):
            lines += [" ".join(original), " ".join(edited)]
    words = Words.split(pa.array(lines), letters_and_digits)
    indices = np.arange(len(lines))
    line_signatures = signatures(words, batch_frequencies(words), least).to_pylist()
    assert len(lines) > 500 and all(
        set(line_signatures[i]) & set(line_signatures[i ^ 1]) for i in indices
    )
    assert sketch_judge(compute_sketches(words), least)(indices, indices ^ 1).all()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.text("aZ9 \t\n\0\1,éÉİK—\u00a0你😀𐐀", max_size=40),
        min_size=2,
        max_size=6,
    )
)
def test_in_place_hashes_match_materialized_word_hashes(texts):
    texts = pa.array(texts, pa.string())[1:]
    actual = PlainWords.split(texts)
    expected = Words.split(texts, letters_and_digits)
    assert np.array_equal(actual.offsets, expected.offsets) and np.array_equal(
        actual.hashes, expected.hashes
    )


def test_in_place_hashes_match_for_every_code_point():
    texts = pa.array(
        [
            f"{chr(code_point)} a{chr(code_point)}".encode(errors="replace")
            for code_point in range(0x110000)
        ],
        pa.string(),
    )
    actual = PlainWords.split(texts)
    expected = Words.split(texts, letters_and_digits)
    assert np.array_equal(actual.offsets, expected.offsets) and np.array_equal(
        actual.hashes, expected.hashes
    )


@pytest.mark.parametrize("least", [0.3, 0.8, 1])
def test_pair_verification_matches_reference_edit_distance(least, monkeypatch):
    monkeypatch.setattr(line_filters, "_WORDS_PER_STEP", 200)
    rng = random.Random(least)
    vocabulary = generate_text("few", 5).split()
    originals = [rng.choices(vocabulary, k=num_words) for num_words in range(1, 25)]
    lines = [
        apply_random_edits(words, num_edits, rng, vocabulary)
        for words in originals
        for num_edits in range(5)
    ]
    left, right = np.triu_indices(len(lines))
    match_mask = line_filters.edit_judge(pa.array(map(" ".join, lines)), least)(
        left, right
    )
    assert match_mask.tolist() == [
        is_similar(lines[a], lines[b], least) for a, b in zip(left, right)
    ]


def test_simple_near_duplicates_skip_per_pair_verification(monkeypatch):
    monkeypatch.delattr(line_filters, "_are_close")
    lines = [
        line
        for n in range(100)
        for line in (
            generate_text(n, 40),
            replace_random_words(generate_text(n, 38), n, 3),
        )
    ]
    assert line_filters.edit_judge(pa.array(lines), 0.8)(
        np.arange(0, 200, 2), np.arange(1, 200, 2)
    ).all()


def test_near_duplicate_cluster_is_not_compared_once_per_blocking_key(
    spark, monkeypatch
):
    lines = [
        replace_random_words(generate_text("family", 300), n, 3) for n in range(40)
    ]
    member_counts = []

    def record_member_count(groups_df, sketches_df, byte_budget):
        member_counts.append(groups_df.count())
        return line_candidates.sketched_waves(groups_df, sketches_df, byte_budget)

    monkeypatch.setattr(fuzzy_lines, "sketched_waves", record_member_count)
    # A batch's blocking keys are stored in its first row, which here is a line with no words.
    docs_df = documents(spark, [(n, f"--\n{line}") for n, line in enumerate(lines)])
    assert collect_sorted_rows(find_repeated_lines(docs_df).remaining(), "doc_id") == [
        (0,)
    ]
    assert member_counts[0] < 20 * len(lines)


def test_workers_exclude_imported_modules_from_gc(spark):
    def check_gc_tracking(batches):
        list(split_batches(batches, "text"))
        yield pa.record_batch(
            {"searched": [any(obj is vars(np) for obj in gc.get_objects())]}
        )

    texts_df = documents(spark, [(1, "a")]).select("text").coalesce(1)
    assert collect_sorted_rows(
        texts_df.mapInArrow(check_gc_tracking, "searched boolean")
    ) == [(False,)]
    assert next(check_gc_tracking([]))["searched"].to_pylist() == [True]


def test_candidate_filters_reject_unrelated_lines():
    words = Words.split(
        pa.array([generate_text(n, 100 + 5 * n) for n in range(200)]),
        letters_and_digits,
    )
    all_signatures = signatures(words, batch_frequencies(words), 0.8).flatten()
    assert len(all_signatures.unique()) == len(all_signatures)
    assert not sketch_judge(compute_sketches(words), 0.8)(
        np.arange(199), np.arange(1, 200)
    ).any()


def test_unrelated_lines_with_same_vocabulary_rarely_share_signatures():
    rng = random.Random(1)
    vocabulary = generate_text("vocabulary", 300).split()
    words = Words.split(
        pa.array([" ".join(rng.choices(vocabulary, k=50)) for _ in range(4000)])
    )
    _, signature_counts = np.unique(
        signatures(words, batch_frequencies(words), 0.8).flatten(), return_counts=True
    )
    assert signature_counts[signature_counts > 1].sum() < 4000


def test_multi_pass_processing_finds_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_candidates, "MIN_WAVE_BYTES", 1)
    lines = [
        replace_random_words(generate_text(n % 4, 30), n, 1 + n % 5) for n in range(40)
    ]
    passes = []

    def split_into_small_passes(groups_df, sketches_df, byte_budget):
        passes.extend(
            line_candidates.sketched_waves(
                groups_df, sketches_df, 16 * groups_df.count()
            )
        )
        return passes

    monkeypatch.setattr(fuzzy_lines, "sketched_waves", split_into_small_passes)
    components = find_connected_components(
        range(len(lines)),
        lambda a, b: is_similar(lines[a].split(), lines[b].split(), 0.8),
    )
    deduplicated_df = find_repeated_lines(
        documents(spark, list(enumerate(lines)))
    ).remaining()
    assert len(passes) == 3 and collect_sorted_rows(deduplicated_df, "doc_id") == [
        (members[0],) for members in components
    ]


def test_word_frequencies_include_every_document(spark):
    texts = [None, "", *(generate_text(n, 5) for n in range(4000))]
    frequencies = fuzzy_lines._commonness(
        documents(spark, list(enumerate(texts))).repartition(5)
    )
    assert np.array_equal(
        frequencies, batch_frequencies(Words.split(pa.array(texts), letters_and_digits))
    )


def test_pipeline_counts_frequencies_without_truncating_long_texts(spark, monkeypatch):
    texts = [generate_text(n, 2000) for n in range(3)]
    compute_frequencies = fuzzy_lines._commonness
    frequencies = []
    monkeypatch.setattr(
        fuzzy_lines,
        "_commonness",
        lambda docs_df: frequencies.append(compute_frequencies(docs_df))
        or frequencies[-1],
    )
    assert (
        corpus_pipeline.deduplicate_lines(
            spark, documents(spark, list(enumerate(texts))), ""
        ).count()
        == 3
    )
    assert np.array_equal(
        frequencies,
        [batch_frequencies(Words.split(pa.array(texts), letters_and_digits))],
    )


def test_simhash_is_bitwise_majority_of_feature_hashes():
    features = np.arange(1000, dtype=np.uint64)
    counts = np.array([1, 2, 255, 256, 486])
    votes = np.split(
        compute_simhashes(features, np.ones(1000, int)), np.cumsum(counts)[:-1]
    )
    assert (
        compute_simhashes(features, counts)
        == [feature_bits.mean(axis=0) > 0.5 for feature_bits in votes]
    ).all()


@given(st.sets(st.integers(0, BITS - 1), max_size=BLOCKS - 1))
def test_simhashes_with_small_hamming_distance_share_block_key(flipped_bits):
    fingerprints = np.tile(np.random.default_rng(0).random(BITS) < 0.5, (2, 1))
    fingerprints[1, list(flipped_bits)] ^= True
    left_keys, right_keys = block_keys(fingerprints)
    assert set(left_keys) & set(right_keys)


def test_simhash_blocking_alone_finds_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        fuzzy_lines,
        "signatures",
        lambda words, frequencies, _: signatures(words, frequencies, 1),
    )
    lines = [
        generate_text(n, 3000) + suffix for suffix in ("", " more") for n in range(50)
    ]
    remaining_ids = collect_sorted_rows(
        find_repeated_lines(documents(spark, list(enumerate(lines)))).remaining(),
        "doc_id",
    )
    assert (
        remaining_ids[:50] == [(doc_id,) for doc_id in range(50)]
        and len(remaining_ids) <= 52
    )


def test_clustering_with_shared_boilerplate_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(line_candidates, "HOT_KEY_LINES", 12)
    rng = random.Random(1)
    boilerplate = generate_text("stock", 16).split()
    vocabulary = generate_text("own", 25).split()
    lines = [
        rng.choices(vocabulary, k=n % 3)
        + boilerplate
        + rng.choices(vocabulary, k=4 + n % 5)
        for n in range(160)
    ]
    components = find_connected_components(
        range(len(lines)), lambda a, b: is_similar(lines[a], lines[b], 0.8)
    )
    docs_df = documents(spark, list(enumerate(map(" ".join, lines)))).repartition(8)
    assert 20 < len(components) < 140
    assert collect_sorted_rows(find_repeated_lines(docs_df).remaining(), "doc_id") == [
        (members[0],) for members in components
    ]


def test_finds_all_near_duplicates_at_similarity_threshold(spark):
    rng, lines = random.Random(1), []
    for num_words in range(3, 43):
        words = generate_text(num_words, num_words).split()
        lines += [
            words,
            *(
                apply_random_edits(
                    words,
                    num_words // 5 + extra_edits,
                    rng,
                    generate_text(0, 50).split(),
                )
                for extra_edits in (0, 1)
            ),
        ]
    components = find_connected_components(
        range(len(lines)), lambda a, b: is_similar(lines[a], lines[b], 0.8)
    )
    docs_df = documents(spark, list(enumerate(map(" ".join, lines))))
    assert collect_sorted_rows(find_repeated_lines(docs_df).remaining(), "doc_id") == [
        (members[0],) for members in components
    ]


def test_keeps_first_line_of_each_connected_component(spark):
    lines = [
        replace_random_words(generate_text(n % 5, 60), n, n % 4) for n in range(90)
    ]
    lines += [" ".join(reversed(line.split())) for line in lines[:6]]
    words = [line.split() for line in lines]

    components = find_connected_components(
        range(len(lines)), lambda a, b: edit_distance(words[a], words[b]) <= 12
    )
    first_indices = {members[0] for members in components}
    assert len(first_indices) < len(set(lines))
    docs_df = documents(
        spark,
        [
            (doc_id, "\n".join(lines[3 * doc_id : 3 * doc_id + 3]))
            for doc_id in range(32)
        ],
    )
    expected = [
        (
            doc_id,
            "\n".join(
                lines[i]
                for i in range(3 * doc_id, 3 * doc_id + 3)
                if i in first_indices
            ),
        )
        for doc_id in range(32)
    ]
    assert (
        collect_sorted_rows(find_repeated_lines(docs_df).report(), "doc_id", "text")
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 100_000)
    multiline_text = "\n".join(f"row {n}" for n in range(30_000))
    rows = [
        (None, "Hello"),
        (1, None),
        (2, ""),
        (3, "hello!\n\n--\nHELLO\nbye"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (5, long_line),
            (6, replace_random_words(long_line, 1, 30)),
            (7, multiline_text),
        ],
    )
    result = find_repeated_lines(docs_df)
    assert collect_sorted_rows(result.report()) == [
        (None, "", 0, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "hello!\n\n--\nbye", 2, 1),
        (4, "", 0, 1),
        (4, "twice", 1, 0),
        (5, long_line, 1, 0),
        (6, "", 0, 1),
        (7, multiline_text, 30_000, 0),
    ]
    assert result.remaining().columns == docs_df.columns
    assert collect_sorted_rows(result.remaining(), "doc_id") == [(3,), (4,), (5,), (7,)]


def test_handles_non_ascii_lines(spark):
    docs_df = documents(
        spark, [(1, "привет мир\n— …\n"), (2, "— …\r\nПривет, мир!\n\n你好")]
    )
    assert collect_sorted_rows(find_repeated_lines(docs_df).report()) == [
        (1, "привет мир\n— …\n", 1, 0),
        (2, "— …\r\n\n你好", 1, 1),
    ]


def test_handles_empty_input(spark):
    assert find_repeated_lines(documents(spark, [])).report().isEmpty()
