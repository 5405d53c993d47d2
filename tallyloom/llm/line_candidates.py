"""Self-join lines on their keys to produce candidate groups rather than candidate pairs.

A line has about two keys for every three words, and most keys are unique to one line. One row per key would cost more
than the corpus itself, so each task packs all its keys for a bucket into a single row, and keys are sorted per bucket.
Even packed keys exceed the corpus size, so they are shuffled in *waves*, each freeing its disk space before the next.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import store, store_result
from tallyloom.llm.words import splitmix64, split_batches, to_string_bytes
from tallyloom.operators.joins import join_aggregate, prefilter

KEYS_PER_BUCKET = 2**19
# A key shared by more than this many lines in one batch is hot. Its lines are spread over all buckets to avoid skew.
HOT_KEY_LINES = 64
# Sketch data up to this size is not worth splitting into another wave.
MIN_WAVE_BYTES = 2**27

# Entry layout: the key, a one-bit hot-key flag, then seven bits for the line's length bin.
_KEY_BYTES = 5
_ENTRY_BYTES = _KEY_BYTES + 1
_HOT = np.uint64(128)
# Lower bound of each length bin. Short lengths get one bin each, and the last bin is unbounded.
_CLASS_STARTS = np.unique(
    np.concat([np.arange(40), np.geomspace(40, 5000, 88).astype(int), [2**40]])
)
# Shuffled lines are identified by a tag, the low bytes of their node ID. A collision only adds extra candidates.
_TAG_BYTES = 6
_BUNDLE = pa.schema({"node": pa.int64(), "words": pa.int32(), "keys": pa.binary()})
_BUNDLE_BYTES_PER_PACK = 2**20


def pack_keys(keys: np.ndarray, offsets: np.ndarray, waves: int = 1) -> pa.Array:
    """Hash each line's keys, delimited by ``offsets``, and pack them into one binary value per wave."""
    hashes = splitmix64(keys.view(np.uint64))
    wave_ids = ((hashes >> 48) * waves >> 16).astype(np.uint8)
    wave_indices = (np.flatnonzero(wave_ids == wave) for wave in range(waves))
    packed = [
        _to_low_bytes(hashes[indices], indices.searchsorted(offsets), _KEY_BYTES)
        for indices in wave_indices
    ]
    return pa.StructArray.from_arrays(packed, [f"wave{wave}" for wave in range(waves)])


def bundle_keys(nodes: pa.Array, words: pa.Array, packed_keys: pa.Array) -> pa.Array:
    """Serialize a batch's :func:`pack_keys` output into its first row, so that Spark moves it as a single value."""
    unique_indices = np.unique(nodes, return_index=True)[1]
    waves = (
        pa.record_batch([nodes, words, keys], _BUNDLE).take(unique_indices)
        for keys in packed_keys.flatten()
    )
    bundles = [pa.array([wave.serialize().to_pybytes()]) for wave in waves]
    first_row = pa.StructArray.from_arrays(bundles, fields=list(packed_keys.type))
    return pa.concat_arrays([first_row, pa.nulls(len(nodes) - 1, packed_keys.type)])


def packed_keys_type(waves: int = 1) -> str:
    """Return the SQL type of the :func:`pack_keys` output."""
    return f"struct<{', '.join(f'wave{wave}: binary' for wave in range(waves))}>"


def node_tag(node: str) -> Column:
    """Return the ``tag`` column that identifies a line in :func:`candidate_groups`."""
    return F.col(node).bitwiseAND(2 ** (8 * _TAG_BYTES) - 1).alias("tag")


def candidate_groups(lines: DataFrame, least: float) -> DataFrame:
    """Return a ``group`` per key, with the ``tag`` of every line that shares the key with a line of similar length.

    ``lines`` has ``node``, ``words`` (the word count), ``keys`` (from :func:`pack_keys`) and ``n_keys``. Group IDs are
    derived from the members, so lines that share many keys are not compared once per key.
    """
    waves = [lines.select("node", "words", keys) for keys in _keys_by_wave(lines)]
    id_exprs = F.xxhash64("tags"), F.expr("bit_xor(xxhash64(tag))")
    return store_result(
        lambda: _assign_group_ids(
            _find_key_collisions(lines, least, waves, _pack_by_bucket), *id_exprs
        ),
        "candidate-groups",
    )


def merged_candidate_groups(lines: DataFrame, least: float) -> DataFrame:
    """Like :func:`candidate_groups` for :func:`bundle_keys` output, but merge groups with the same min and max tag.

    In a cluster of near-duplicates, each key is shared by a slightly different subset. Merging compares the cluster a
    few times instead of once per key. No pair is lost, and unrelated groups rarely have two members in common.
    """
    keys = _keys_by_wave(lines)
    # A wave reads only its part of each stored file, so one task reads as many files as there are waves.
    num_tasks = max(
        len(lines.inputFiles()) // len(keys),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    waves = [
        lines.select(wave).filter("keys IS NOT NULL").coalesce(num_tasks)
        for wave in keys
    ]
    id_exprs = F.expr("xxhash64(array_min(tags), array_max(tags))"), F.expr(
        "xxhash64(max(tag), min(tag))"
    )
    find_collisions = partial(_find_key_collisions, lines, least, waves, _pack_bundles)
    return store_result(
        lambda: _assign_group_ids(find_collisions(), *id_exprs), "candidate-groups"
    )


def sketched_waves(groups: DataFrame, lines: DataFrame, room: int) -> list[DataFrame]:
    """Join the members of ``groups`` to ``lines`` to add their ``node`` and their ``sketch``, aliased as ``payload``.

    A sketch is duplicated in each of its groups, so whole groups are partitioned into waves of about ``room`` bytes.
    """
    sketches = lines.select(node_tag("node"), "node", F.col("sketch").alias("payload"))
    sketches = store(
        prefilter(sketches, "tag", groups.select("tag")),
        "candidate-sketches",
        dictionaries=False,
    )
    sizes = groups.join(
        sketches.selectExpr("tag", "16 + octet_length(payload) AS bytes"), "tag"
    )
    waves = math.ceil(
        (sizes.agg(F.sum("bytes")).first()[0] or 1) / max(room, MIN_WAVE_BYTES)
    )
    return [
        groups.filter(F.pmod("group", waves) == wave).join(sketches, "tag").drop("tag")
        for wave in range(waves)
    ]


def _keys_by_wave(lines: DataFrame) -> list[Column]:
    return [
        F.col("keys")[wave].alias("keys")
        for wave in lines.schema["keys"].dataType.names
    ]


def _find_key_collisions(
    lines: DataFrame, least: float, waves: list[DataFrame], pack: Callable
) -> DataFrame:
    """Return the ``tags`` of the lines that share each key in a bucket. The tags of a ``hot_key`` span many rows."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_per_wave = (lines.agg(F.sum("n_keys")).first()[0] or 1) / len(waves)
    num_buckets = num_partitions * math.ceil(
        keys_per_wave / num_partitions / KEYS_PER_BUCKET
    )
    pack = partial(pack, buckets=num_buckets, hot_lines=HOT_KEY_LINES)

    def group_wave(wave_df: DataFrame) -> DataFrame:
        packed = wave_df.mapInArrow(pack, "bucket int, entries binary, tags binary")
        partitioned = packed.repartitionById(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        return partitioned.mapInArrow(
            partial(_group_buckets, least=least), "hot_key bigint, tags array<bigint>"
        )

    return reduce(
        DataFrame.union,
        [store(group_wave(wave), "wave-groups", dictionaries=False) for wave in waves],
    )


def _assign_group_ids(
    collisions: DataFrame, name: Column, hot_group_id: Column
) -> DataFrame:
    """Assign each ``tag`` a ``group`` ID: ``name`` for its row, or ``hot_group_id`` aggregated over its hot key."""

    def explode_members(groups: DataFrame) -> DataFrame:
        return groups.select("group", F.explode("tags").alias("tag")).distinct()

    complete_groups = (
        collisions.filter("hot_key IS NULL")
        .withColumn("group", name)
        .repartition("group")
    )
    # No single bucket holds all the lines of a hot key, so its group ID can only be computed here.
    hot_members = store(
        explode_members(
            collisions.filter("hot_key IS NOT NULL").withColumnRenamed(
                "hot_key", "group"
            )
        ),
        "hot-groups",
    )
    hot_with_ids = join_aggregate(
        hot_members,
        hot_members.groupBy("group").agg(hot_group_id.alias("name")),
        ["group"],
    )
    return explode_members(complete_groups).union(
        hot_with_ids.select("name", "tag").distinct()
    )


def _pack_bundles(
    batches: Iterator[pa.RecordBatch], buckets: int, hot_lines: int
) -> Iterator[pa.RecordBatch]:
    def deserialize(bundles: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                pa.ipc.read_record_batch(bundle.as_buffer(), _BUNDLE)
                for bundle in bundles["keys"]
            ]
        )

    return _pack_by_bucket(
        map(deserialize, split_batches(batches, "keys", _BUNDLE_BYTES_PER_PACK)),
        buckets,
        hot_lines,
    )


def _pack_by_bucket(
    batches: Iterator[pa.RecordBatch], buckets: int, hot_lines: int
) -> Iterator[pa.RecordBatch]:
    for lines in batches:
        lines = lines.take(np.unique(lines["node"], return_index=True)[1])
        data, offsets = to_string_bytes(lines["keys"])
        if not data:
            continue
        keys = _from_low_bytes(data, _KEY_BYTES)
        key_counts = np.diff(offsets) // _KEY_BYTES
        nodes = np.repeat(lines["node"].to_numpy().view(np.uint64), key_counts)
        length_bins = (
            _CLASS_STARTS.searchsorted(lines["words"], "right").view(np.uint64) - 1
        )
        entries = keys << 8 | np.repeat(length_bins, key_counts)
        bucket_ids = (keys >> 8) * buckets >> 32

        sorted_keys = np.sort(keys)
        if len(
            hot_keys := np.unique(
                sorted_keys[hot_lines:][
                    sorted_keys[hot_lines:] == sorted_keys[:-hot_lines]
                ]
            )
        ):
            hot_indices = np.flatnonzero(_is_in(keys, hot_keys))
            entries[hot_indices] |= _HOT
            # Keep one line in the key's original bucket, so that lines sent there by other tasks join the same group.
            salted_indices = np.delete(
                hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
            )
            bucket_ids[salted_indices] = nodes[salted_indices] % buckets

        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_sizes = np.bincount(bucket_ids.view(np.int64))
        bucket_offsets = np.cumulative_sum(
            bucket_sizes[bucket_sizes > 0], include_initial=True
        )
        yield pa.record_batch(
            {
                "bucket": pa.array(np.flatnonzero(bucket_sizes), pa.int32()),
                "entries": _to_low_bytes(entries[order], bucket_offsets, _ENTRY_BYTES),
                "tags": _to_low_bytes(nodes[order], bucket_offsets, _TAG_BYTES),
            }
        )


def _group_buckets(
    batches: Iterator[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches(batches, "entries")
        for row in zip(*batch.to_pydict().values())
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        entries, tags = map(b"".join, list(zip(*bucket_rows))[1:])
        entries = _from_low_bytes(entries, _ENTRY_BYTES)
        if len(indices := _find_shared_or_hot_entries(entries)):
            yield _group_tags_by_key(
                entries[indices], _from_low_bytes(tags, _TAG_BYTES)[indices], least
            )


def _find_shared_or_hot_entries(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries with a hot or duplicate key. Uses a plain sort, as argsort is much slower."""
    index_bits = len(entries).bit_length()
    indexed_keys = entries >> 8 << index_bits | np.arange(len(entries), dtype=np.uint64)
    indexed_keys.sort()
    duplicates = np.flatnonzero(indexed_keys[1:] ^ indexed_keys[:-1] < 2**index_bits)
    mask = entries & _HOT > 0
    mask[
        indexed_keys[np.concat([duplicates, duplicates + 1])] & (2**index_bits - 1)
    ] = True
    return np.flatnonzero(mask)


def _group_tags_by_key(
    entries: np.ndarray, tags: np.ndarray, least: float
) -> pa.RecordBatch:
    order = entries.argsort()
    entries, tags = entries[order], tags[order]
    keys = entries >> 8
    length_bins = (entries & (_HOT - 1)).astype(np.uint8)
    is_hot = _is_in(keys, keys[entries & _HOT > 0])
    # A key's lines are sorted by length, so split the group at any length gap too large for a similar pair to span.
    is_length_gap = (
        _CLASS_STARTS[length_bins[:-1] + 1] - 1
        < (least - 1e-9) * _CLASS_STARTS[length_bins[1:]]
    )
    is_start = np.concat(
        [[True], (keys[1:] != keys[:-1]) | is_length_gap & ~is_hot[1:]]
    )
    shared = np.flatnonzero(is_hot | ~(is_start & np.roll(is_start, -1)))
    group_ids = np.cumsum(is_start[shared]) - 1
    tags = tags[shared]
    keys = keys[shared]
    is_hot = is_hot[shared]

    # Deduplicate and sort each group's tags, so that identical groups get the same ID in every bucket.
    unique_tags, tag_indices = np.unique(tags, return_inverse=True)
    members = np.sort(group_ids << 32 | tag_indices)
    members = members[np.diff(members, prepend=-1) > 0]
    group_starts = np.flatnonzero(is_start[shared])
    tags = unique_tags[members & (2**32 - 1)]
    offsets = members.searchsorted(np.arange(len(group_starts) + 1) << 32)
    is_hot = is_hot[group_starts]
    hot_keys = pa.array(keys[group_starts].view(np.int64), mask=~is_hot)
    tag_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tags.view(np.int64))
    return pa.record_batch({"hot_key": hot_keys, "tags": tag_lists}).filter(
        is_hot | (np.diff(offsets) > 1)
    )


def _is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(wanted)).to_numpy(zero_copy_only=False)


def _to_low_bytes(values: np.ndarray, offsets: np.ndarray, size: int) -> pa.Array:
    """Pack the lowest ``size`` bytes of each value into one binary value per segment delimited by ``offsets``."""
    buffers = [
        (offsets * size).astype(np.int32),
        np.ndarray(len(values), f"V{size}", values, strides=8).tobytes(),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _from_low_bytes(data: bytes, size: int) -> np.ndarray:
    return np.ndarray(len(data) // size, "<u8", data + bytes(8), strides=size) & (
        2 ** (8 * size) - 1
    )
