"""Count all words and short n-grams of a corpus in fixed-size tables, which Spark aggregates by shard."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.line_filters import count_ngrams
from tallyloom.llm.words import PlainWords, to_binary_array, split_batches

_NUM_SHARDS = 64
_SHARD_SCHEMA = "shard bigint, counts binary"


def count_corpus_ngrams(docs: DataFrame) -> np.ndarray:
    """Return the :func:`count_ngrams` tables aggregated over the full ``text`` of every row in ``docs``."""
    partial_counts = docs.select("text").mapInArrow(
        _count_partition_ngrams, _SHARD_SCHEMA
    )
    totals = partial_counts.repartition("shard").mapInArrow(
        lambda shards: _split_into_shards(_sum_shards(shards)), _SHARD_SCHEMA
    )
    return _sum_shards(totals.toArrow().to_batches())


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    words = (PlainWords.split(docs["text"]) for docs in split_batches(batches, "text"))
    return _split_into_shards(count_ngrams(words))


def _split_into_shards(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    shards = counts.reshape(_NUM_SHARDS, -1)
    yield pa.record_batch(
        {
            "shard": np.arange(_NUM_SHARDS),
            "counts": to_binary_array(shards, ~shards.any(axis=1)),
        }
    ).drop_null()


def _sum_shards(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    total = count_ngrams([])
    for batch in split_batches(batches, "counts"):
        for shard, counts in zip(*batch.to_pydict().values()):
            total.reshape(_NUM_SHARDS, -1)[shard] += np.frombuffer(counts, np.int64)
    return total
