"""Surrogate keys and row numbers, generated without moving a table or a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate
from tallyloom.sources.scratch import snapshot

KEYS_PER_BLOCK = 2**20
MAX_PARTITIONS = 2**20
MAX_WINDOW_ROWS = 200_000

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def generate_surrogate_keys(start: int, keys_per_block: int = KEYS_PER_BLOCK) -> Column:
    """Generate unique, non-consecutive keys from ``start`` upwards, without a shuffle or an extra pass.

    Each task allocates keys from its own blocks, like sessions using a cached database sequence. The values depend on
    partitioning, so materialize the rows before referencing their keys.
    """
    block_sql = f"{_ROW_IN_PARTITION} div {keys_per_block} * {MAX_PARTITIONS} + spark_partition_id()"
    key_sql = f"{start} + ({block_sql}) * {keys_per_block} + {_ROW_IN_PARTITION} % {keys_per_block}"
    return F.expr(
        f"IF(spark_partition_id() < {MAX_PARTITIONS}, {key_sql}, raise_error('too many partitions for keys'))"
    )


def uuid_key(*natural_key: str) -> Column:
    """Return a name-based (version 3) UUID of the given columns, deterministic across runs and retries."""
    digest = F.md5(F.to_json(F.struct(*natural_key)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start`` in the given order.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition sizes are collected.
    The partitions are materialized first, because range bounds are sampled and must not change between the two steps.
    """
    partitioned_df = snapshot(
        # Use the source partition ID as a tiebreaker so that many rows with equal sort keys can span several ranges.
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*", "spark_partition_id() AS _range", f"{_ROW_IN_PARTITION} AS _row"
        ),
        "ranges",
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _row"
    )
    return partitioned_df.withColumn(output_col, row_number).drop("_range", "_row")


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``output_col`` with 1-based row numbers within each group in the given order.

    Groups of up to ``max_window_rows`` rows use a window function. Larger groups are range-partitioned instead.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    skewed_keys_df = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {max_window_rows}")
        .select(*group_cols)
    )
    # Collect the keys so groups are counted only once. The driver gets at most one key per ``max_window_rows`` rows.
    if not (skewed_keys := skewed_keys_df.toArrow()):
        return df.withColumn(output_col, row_number)

    skewed_keys_df = df.sparkSession.createDataFrame(skewed_keys, skewed_keys_df.schema)
    non_skewed_df = join_aggregate(
        df, skewed_keys_df, group_cols, "left_anti"
    ).withColumn(output_col, row_number)
    skewed_df = add_row_numbers(
        join_aggregate(df, skewed_keys_df, group_cols, "left_semi"),
        [*group_cols, *order_by],
        "_overall",
    )
    offsets_df = snapshot(
        skewed_df.groupBy(*group_cols).agg(F.min("_overall").alias("_first")),
        "group-starts",
    )
    renumbered_df = join_aggregate(skewed_df, offsets_df, group_cols).withColumn(
        output_col, F.expr("_overall - _first + 1")
    )
    return non_skewed_df.unionByName(renumbered_df.drop("_overall", "_first"))
