"""Skew-tolerant joins. None forces a broadcast; Spark chooses one only when a side is small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.schema import quoted
from tallyloom.sources.scratch import snapshot

PARTNERS_PER_SHARE = 100
# Maximum size of the prefilter bitmap, in 64-bit words.
MAX_BITMAP_CELLS = 2**19


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, using a null-safe join that tolerates skew.

    A plain equi-join would reuse the aggregate's partitioning, which prevents Spark from splitting skewed partitions.
    A null-safe join hashes different expressions, so the small aggregate is reshuffled and adaptive query execution
    (AQE) can distribute a hot key's rows across many tasks.
    """
    aliases = {key: f"_summary_{key}" for key in on}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(
        agg_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def prefilter(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep all ``rows`` whose ``column`` is in the single-column ``keys`` (null included), plus some false positives.

    A single-hash Bloom filter of the keys is sent to the executors, so rejected rows are never shuffled. Its size is
    capped: many millions of keys only raise the false positive rate. ``keys`` is scanned twice.
    """
    num_words = min(keys.count() // 2 + 1, MAX_BITMAP_CELLS)
    hash_sql = f"xxhash64({quoted(column)})"
    word_idx = F.expr(f"pmod({hash_sql} >> 6, {num_words})")
    bit_idx_sql = f"int({hash_sql} & 63)"
    cast_keys_df = keys.toDF("key").select(
        F.col("key").cast(rows.schema[column].dataType).alias(column)
    )
    key_bits_df = cast_keys_df.select(
        word_idx.alias("cell"), F.expr(f"shiftleft(1L, {bit_idx_sql}) AS bits")
    )
    zeros_df = rows.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "id", "0L"
    )
    bitmap_df = (
        key_bits_df.union(zeros_df).groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = bitmap_df.selectExpr(
        "sort_array(collect_list(struct(cell, bits))).bits"
    ).scalar()
    return rows.filter(
        F.bit_get(F.get(bitmap, word_idx.cast("int")), F.expr(bit_idx_sql)) == 1
    )


def salted_join(
    rows: DataFrame, partners: DataFrame, key: str, share_size: int = PARTNERS_PER_SHARE
) -> DataFrame:
    """Inner join ``rows`` to ``partners``, a materialized table that may have very many rows per ``key``.

    AQE detects skew from input sizes, so it would leave a huge fan-out to a single task. A key with over ``share_size``
    rows in ``partners`` is salted into buckets of about that size, and its ``rows`` are replicated to every bucket.
    """
    salt_counts_df = partners.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {share_size}) AS _shares")
    )
    if (salt_counts_df.agg(F.max("_shares")).first()[0] or 0) <= 1:
        return rows.join(partners, key)
    salted_df = join_aggregate(partners, salt_counts_df, [key]).withColumn(
        "_share", F.pmod(F.xxhash64(*partners.columns), "_shares")
    )
    replicated_df = join_aggregate(rows, salt_counts_df, [key]).withColumn(
        "_share", F.expr("explode(sequence(0, _shares - 1))")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_df, right_df = (
        df.drop("_shares").repartition(num_partitions, key, "_share")
        for df in (replicated_df, salted_df)
    )
    return left_df.join(right_df, [key, "_share"]).drop("_share")


def flag_known_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``known_<column>``, true if ``column`` is null or in ``keys``, a single column of distinct values."""
    joined_df = rows.join(keys.toDF("_key"), F.col(column) == F.col("_key"), "left")
    return joined_df.withColumn(
        f"known_{column}", F.col(column).eqNullSafe(F.col("_key"))
    ).drop("_key")


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], value: str
) -> DataFrame:
    """Add ``value`` from the matching row of ``table``, or null if there is none. Multiple matches fail the job."""
    matches_df = (
        table.dropna(subset=list(on))
        .groupBy(*on)
        .agg(F.first(value).alias(value), F.count("*").alias("_found"))
    )
    error_message = F.concat(
        F.lit(f"more than one {value} for "), F.to_json(F.struct(*on))
    )
    checked_value = F.when(F.col("_found") > 1, F.raise_error(error_message)).otherwise(
        F.col(value)
    )
    return (
        join_aggregate(rows, matches_df, on, "left")
        .withColumn(value, checked_value)
        .drop("_found")
    )


def lookup_first(
    rows: DataFrame, table: DataFrame, on: Sequence[str], value: str, order_by: str
) -> DataFrame:
    """Add ``value`` from the matching row of ``table`` with the smallest ``order_by``, or null if there is none."""
    first_matches_df = (
        table.dropna(subset=list(on))
        .groupBy(*on)
        .agg(F.min_by(value, order_by).alias(value))
    )
    return join_aggregate(rows, first_matches_df, on, "left")


def join_as_of(
    rows: DataFrame, versions_df: DataFrame, key: str, day: str, how: str = "inner"
) -> DataFrame:
    """Join each row to the versions of its ``key`` that are valid on its ``day`` (a point-in-time join).

    A version is valid from ``valid_from`` to ``valid_to`` inclusive; a null ``valid_to`` is open-ended.
    Versions are usually exploded from arrays of unknown length, so they are materialized to give Spark their true size.
    """
    key, day, versions_df = (
        quoted(key),
        quoted(day),
        snapshot(versions_df.withColumnRenamed(key, "_version_of"), "versions"),
    )
    join_condition = F.expr(
        f"{key} = _version_of AND {day} >= valid_from AND (valid_to IS NULL OR {day} <= valid_to)"
    )
    return rows.join(versions_df, join_condition, how).drop(
        "_version_of", "valid_from", "valid_to"
    )
