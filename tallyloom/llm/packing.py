"""Token-budget batching, with length buckets chosen to minimize padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import row_key, store
from tallyloom.llm.offsets import assign_shuffled_offsets
from tallyloom.llm.tokenizer import Tokenizer


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: ``max_length`` tokens per sequence and ``token_budget`` tokens per batch, including padding."""

    max_length: int = 4096
    token_budget: int = 65536
    buckets: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "there must be a bucket, and the budget must hold a sequence of the greatest length"
            )


@dataclass(frozen=True)
class PackingPlan:
    """Batch assignments for ``docs`` from ``plan_batches``. ``boundaries`` holds the padded length of each bucket."""

    docs: DataFrame
    tokenizer: Tokenizer
    batching: BatchingConfig
    boundaries: list[int]
    placed: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its document id, token range, ``bucket``, ``batch_id`` and ``slot``."""
        return self.placed.select("key.doc_id", "*").drop("key")

    def batches(self) -> DataFrame:
        """Return one row per training batch with padded ``input_ids``, unpadded ``lengths`` and ``doc_ids``."""
        max_length = self.batching.max_length
        encoded = self.docs.select(
            row_key(self.docs), self.tokenizer.encode("text").alias("ids")
        )

        def slice_chunk(offset: Column) -> Column:
            return F.struct(
                offset.alias("first_token"),
                F.slice("ids", offset + 1, max_length).alias("tokens"),
            )

        chunks = encoded.select(
            "key",
            F.inline(
                F.transform(
                    _sequence_start_offsets(F.size("ids"), max_length), slice_chunk
                )
            ),
        )
        with_tokens = self.placed.join(
            chunks.dropDuplicates(["key", "first_token"]), ["key", "first_token"]
        )
        padding = F.array_repeat(
            F.lit(self.tokenizer.padding_id), F.col("padded_length") - F.col("n_tokens")
        )
        row = F.struct(
            "slot", "key.doc_id", "n_tokens", F.concat("tokens", padding).alias("ids")
        )
        batches = with_tokens.groupBy("batch_id", "bucket").agg(
            F.sort_array(F.collect_list(row)).alias("rows")
        )
        return batches.selectExpr(
            "batch_id",
            "bucket",
            "rows.ids AS input_ids",
            "rows.n_tokens AS lengths",
            "rows.doc_id AS doc_ids",
        )


def plan_batches(
    docs: DataFrame, tokenizer: Tokenizer, config: BatchingConfig = BatchingConfig()
) -> PackingPlan:
    """Assign every token of ``docs`` (``doc_id``, ``text``) to exactly one batch.

    Documents longer than ``max_length`` are split into multiple sequences. Bucket boundaries are computed from the
    exact histogram of sequence lengths, which has at most ``max_length`` rows. Within a bucket, sequences fill batches
    in a seeded random order, and only the last batch can be partial.

    Null and empty texts produce no sequences. Duplicate rows are all packed and are shuffled independently. Texts are
    never truncated, but runs of tens of thousands of whitespace characters or letters are split, and no token spans a
    split. Other columns are ignored, and empty input produces no batches.
    """
    token_counts = (
        docs.select(row_key(docs), tokenizer.count("text").alias("tokens"))
        .groupBy("key", "tokens")
        .count()
    )
    sequences = (
        token_counts.withColumn("copy", F.expr("explode(sequence(1, count))"))
        .withColumn(
            "first_token",
            F.explode(_sequence_start_offsets(F.col("tokens"), config.max_length)),
        )
        .selectExpr(
            "key",
            "copy",
            "first_token",
            f"least(tokens - first_token, {config.max_length}) AS n_tokens",
        )
    )
    sequences = store(sequences, "sequences")
    histogram = np.array(
        sorted(sequences.groupBy("n_tokens").count().collect()), np.int64
    ).reshape(-1, 2)
    lengths, counts = histogram.T
    boundaries = find_optimal_boundaries(lengths, counts, config.buckets)

    batch_sizes = config.token_budget // np.array(boundaries, np.int64)
    batch_counts = np.ceil(
        np.bincount(np.searchsorted(boundaries, lengths), counts) / batch_sizes
    ).astype(np.int64)

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist()).cast("array<bigint>")[F.col("bucket")]

    upper_bounds = F.lit(boundaries).cast("array<int>")
    bucket = F.size(F.filter(upper_bounds, lambda bound: bound < F.col("n_tokens")))
    bucketed = sequences.withColumns({"bucket": bucket, "one": F.lit(1)})
    assignments = assign_shuffled_offsets(
        bucketed, "bucket", "one", ["key", "copy", "first_token"], config.seed
    ).select(
        "key",
        "first_token",
        "n_tokens",
        "bucket",
        upper_bounds[F.col("bucket")].alias("padded_length"),
        (
            lookup_by_bucket(np.cumsum(batch_counts) - batch_counts)
            + F.floor(F.col("start") / lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (F.col("start") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )
    return PackingPlan(docs, tokenizer, config, boundaries, assignments)


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize padding for a histogram with ascending ``lengths``.

    Uses dynamic programming: ``cost[b, end]`` is the minimum token count, including padding, needed to fit the ``end``
    shortest lengths into ``b`` buckets. The last bucket begins at ``start[b, end]``; ties go to the earliest start.
    """
    cumulative_counts = np.cumulative_sum(counts, include_initial=True)
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[:, 0] = 0
    start = np.zeros_like(cost)
    for end in range(1, len(lengths) + 1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * lengths[end - 1]
        )
        start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = start[buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _sequence_start_offsets(token_count: Column, max_length: int) -> Column:
    return F.when(
        token_count > 0, F.sequence(F.lit(0), token_count - 1, F.lit(max_length))
    )
