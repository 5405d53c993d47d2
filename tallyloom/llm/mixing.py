"""Mix sources to target weights, into shards that are each an unbiased sample of the whole mix.

Each source is a stream of words: its documents in a seeded order, repeated if the target exceeds the source size. The
stream is split into blocks up to the source's target. A tree of hypergeometric splits then divides these exact block
quotas among the shards, which is equivalent to a global shuffle of the blocks without collecting them in one place.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.corpus import join_documents, row_key, store, unpack_documents
from tallyloom.llm.expressions import NON_SPACE, SPACE, let, uniform, word_count
from tallyloom.llm.offsets import assign_shuffled_offsets
from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.keys import add_row_numbers

# A prime larger than any block count, so that modular multiplication by it permutes the blocks.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class ShardingConfig:
    """Layout of a mix: blocks of ``block_words`` words, spread over shards of about ``shard_words`` words each."""

    block_words: int = 1024
    shard_words: int = 2**23
    min_shards: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """The mix that ``plan_mix`` sampled from ``docs``. ``draws`` has one row per sampled copy of a document."""

    docs: DataFrame
    sized: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int

    def whole(self) -> "Mix":
        """Return this mix without truncation. A source's last document is kept if at least half of it was sampled."""
        return replace(
            self,
            draws=self.draws.filter("2 * words >= size").withColumn(
                "words", F.col("size")
            ),
        )

    def accounts(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and the words and copies sampled."""
        totals = self.draws.groupBy("row").agg(
            F.sum("words").alias("taken"), F.count("*").alias("copies")
        )
        stats = join_aggregate(self.sized, self.sources, ["source"]).join(
            totals, "row", "left"
        )
        stats = stats.fillna(0, ["taken", "copies"])
        return stats.select(
            "key.doc_id", "size", "source_size", "target", "taken", "copies"
        )

    def documents(self) -> DataFrame:
        """Return one row per draw with the document's original columns, in one shuffled partition per shard."""
        sampled = (
            join_documents(self.docs, self.draws)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
        )
        tokens = F.split("doc.text", f"(?<={NON_SPACE})(?={SPACE})")
        truncated = F.array_join(F.slice(tokens, 1, F.col("words").cast("int")), "")
        return unpack_documents(
            sampled,
            text=F.when(F.col("words") < F.col("size"), truncated).otherwise(
                F.col("doc.text")
            ),
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    volume: float,
    max_epochs: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> Mix:
    """Sample ``volume`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``), allocated by ``weight``.

    ``weight`` is evaluated on a table of ``source``, ``source_size`` and ``place`` (the zero-based rank by name, nulls
    last). Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. Each
    target is met to the word, so the last document sampled from a source may be truncated; ``Mix.whole`` rounds that to
    whole documents. The result is deterministic for a given input and seed.

    Documents without words are never sampled, nor are sources whose weight is null or not positive. Rows with a null
    source form one source, and duplicate rows count as separate documents. A long document goes entirely to the shard
    of its first block. Other columns are passed through unchanged, and an empty input gives an empty mix.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = store(
        docs.select(
            row_key(docs), row_id, "source", word_count(F.col("text")).alias("size")
        ),
        "sizes",
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = add_row_numbers(
        sources, [F.col("source").asc_nulls_last()], "place", start=0
    )
    sources = _compute_source_targets(sources, weight, volume, max_epochs).withColumn(
        "quota", F.round("target").cast("bigint")
    )
    sources = store(
        sources.withColumn("blocks", F.ceil(F.col("quota") / sharding.block_words)),
        "sources",
    )
    shards = max(
        sharding.min_shards,
        math.ceil((sources.agg(F.sum("quota")).first()[0] or 0) / sharding.shard_words),
    )

    streams = assign_shuffled_offsets(
        doc_sizes.filter("size > 0"), "source", "size", ["key"], sharding.seed
    )
    sampled = join_aggregate(streams, sources, ["source"]).filter("start < quota")
    copies = sampled.withColumn(
        "offset", F.expr("explode(sequence(start, quota - 1, source_size))")
    )
    copies = copies.withColumn("block", F.expr(f"offset div {sharding.block_words}"))
    blocks = _permute_blocks(
        store(split_quotas(sources, shards, sharding.seed), "shard-quotas"),
        sharding.seed,
    )
    draws = join_aggregate(copies, blocks.hint("merge"), ["source", "block"]).select(
        "key",
        "row",
        "size",
        "shard",
        F.expr("least(size, quota - offset) AS words"),
        F.xxhash64(F.lit(sharding.seed), "source", "offset").alias("position"),
    )
    return Mix(docs, doc_sizes, sources, store(draws, "draws"), shards)


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus, capped at two epochs. Weights cycle through 5, 2, 1 by source name, nulls last."""
    return plan_mix(
        docs, F.lit([5, 2, 1])[F.col("place") % 3], volume=1.5, max_epochs=2
    )


def split_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide each source's ``blocks`` among equal-sized shards: a ``shard`` gets ``count`` draws starting at ``first``.

    Each tree node holds a range of shards and its per-source quotas. One multivariate hypergeometric sample allocates
    the left child's share of the blocks, and the right child gets the rest. All nodes of a level split in parallel.

    Sampling runs first across bundles of sources and then within each bundle. This gives the same distribution, and
    no row holds more than about the square root of the number of sources.
    """
    quotas = F.expr(
        "sort_array(collect_list(struct(source, blocks, 0L AS first, blocks AS count))) AS quotas"
    )
    bundle = F.pmod(F.xxhash64("source"), math.isqrt(sources.count()) + 1).alias(
        "bundle"
    )
    nodes = (
        sources.groupBy(bundle)
        .agg(quotas)
        .withColumns({"shard": F.lit(0), "width": F.lit(shards)})
    )
    left_width = F.floor(F.col("width") / 2).cast("int")

    def make_child(shard: Column, width: Column, quotas: Column) -> Column:
        nonzero_quotas = F.filter(quotas, lambda quota: quota["count"] > 0)
        return F.struct(
            shard.alias("shard"), width.alias("width"), nonzero_quotas.alias("quotas")
        )

    def get_right_quota(quota: Column, left_count: Column) -> Column:
        return quota.withField("first", quota["first"] + left_count).withField(
            "count", quota["count"] - left_count
        )

    def get_left_quota(quota: Column, left_count: Column) -> Column:
        return quota.withField("count", left_count)

    left = make_child(
        F.col("shard"), left_width, F.zip_with("quotas", "given", get_left_quota)
    )
    right = make_child(
        F.col("shard") + left_width,
        F.col("width") - left_width,
        F.zip_with("quotas", "given", get_right_quota),
    )
    node_seed = F.xxhash64(F.lit(seed), "shard", "width")
    left_counts = _sample_multivariate_hypergeometric(
        F.col("quotas.count"), F.col("wanted"), F.xxhash64(node_seed, "bundle")
    )
    for _ in range((shards - 1).bit_length()):
        nodes = store(nodes, "quota-nodes")
        allocated = nodes.join(
            _allocate_bundle_quotas(nodes, left_width / F.col("width"), node_seed),
            ["shard", "bundle"],
        )
        children = allocated.withColumn("given", left_counts).select(
            "bundle", F.inline(F.array(left, right))
        )
        nodes = children.filter("size(quotas) > 0")
    return nodes.select("shard", F.inline("quotas")).filter("count > 0")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` are among ``draws`` items taken without replacement from ``population``.

    Uses the Gumbel-max trick: iterates over the outcomes with non-negligible probability and keeps the one with the
    highest log-probability plus Gumbel noise. This needs only the ratios of consecutive probabilities.
    """
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    margin = 8 * F.sqrt(mean) + 16
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - margin))
    high = F.least(draws, successes, F.ceil(mean + margin))

    def make_state(log_mass: Column, best: Column) -> Column:
        return F.struct(log_mass.alias("log_mass"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        noisy_score = acc["log_mass"] - F.log(-F.log(uniform(seed, outcome)))
        return make_state(
            acc["log_mass"] + F.log(ratio),
            F.greatest(acc["best"], make_candidate(noisy_score, outcome)),
        )

    return F.aggregate(
        F.sequence(low, high),
        make_state(F.lit(0.0), make_candidate(F.lit(-math.inf), low)),
        update_state,
    )["best"]["outcome"]


def _allocate_bundle_quotas(
    nodes: DataFrame, fraction: Column, seed: Column
) -> DataFrame:
    """Return the number of blocks ``wanted`` from each bundle when sampling ``fraction`` of its node's blocks."""
    bundle_total = F.struct("bundle", _array_sum(F.col("quotas.count")).alias("count"))
    bundle_totals = nodes.groupBy("shard", "width").agg(
        F.sort_array(F.collect_list(bundle_total)).alias("piles")
    )
    counts = F.col("piles.count")
    sampled_counts = _sample_multivariate_hypergeometric(
        counts, F.round(_array_sum(counts) * fraction).cast("bigint"), seed
    )
    allocated = bundle_totals.withColumns(
        {"bundle": F.col("piles.bundle"), "wanted": sampled_counts}
    )
    return allocated.select("shard", F.inline(F.arrays_zip("bundle", "wanted")))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items without replacement from categories sized by ``counts``, returning a count for each."""

    def make_state(population: Column, remaining: Column, samples: Column) -> Column:
        return F.struct(
            population.alias("pool"), remaining.alias("wanted"), samples.alias("parts")
        )

    def update_state(acc: Column, count: Column) -> Column:
        population = acc["pool"]
        remaining = acc["wanted"]
        samples = acc["parts"]
        sample = sample_hypergeometric(
            population, count, remaining, F.xxhash64(seed, F.size(samples))
        )
        return let(
            sample,
            lambda n: make_state(
                population - count, remaining - n, F.concat(samples, F.array(n))
            ),
        )

    return F.aggregate(
        counts,
        make_state(_array_sum(counts), draws, F.array().cast("array<bigint>")),
        update_state,
    )["parts"]


def _permute_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Map each shard's draws to blocks through one permutation per source, so that every block is used exactly once."""
    draws = quotas.repartition("shard").withColumn(
        "draw", F.expr("explode(sequence(first, first + count - 1))")
    )
    permuted = (
        f"pmod(CAST(draw AS decimal(16)) * {_PRIME} + xxhash64({seed}, source), blocks)"
    )
    return draws.selectExpr("source", "shard", f"CAST({permuted} AS bigint) AS block")


def _compute_source_targets(
    sources: DataFrame, weight: Column, volume: float, max_epochs: int
) -> DataFrame:
    """Add ``target = min(cap, weight * scale)``, with the scale at which the targets sum to the requested volume.

    The scale starts at 0. Each iteration fixes the sources that have reached their caps and redistributes the remainder
    to the others. This is Newton's method on the sum of the targets, and it usually converges in a few iterations.
    """
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    weighted = weighted.withColumn(
        "cap",
        F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0),
    )

    def compute_next_scale(scale: float) -> float:
        is_capped = F.col("cap") <= F.col("weight") * scale
        remaining_words = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        # Sum as decimals so that the result does not depend on row order.
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))
        )
        return (
            weighted.agg(
                F.try_divide(remaining_words, uncapped_weight.cast("double"))
            ).first()[0]
            or scale
        )

    scale = 0.0
    while (next_scale := compute_next_scale(scale)) > scale:
        scale = next_scale
    target = F.least(F.col("cap").cast("double"), F.col("weight") * scale)
    return weighted.select("source", "source_size", target.alias("target"))
