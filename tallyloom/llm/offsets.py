"""Distributed prefix sums in a seeded random order, for groups too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.expressions import uniform
from tallyloom.operators.joins import join_aggregate


def assign_shuffled_offsets(
    df: DataFrame, group_col: str, size_col: str, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Order each group by a seeded hash of ``key_cols`` and add ``start``, the exclusive prefix sum of ``size_col``.

    The n rows are split into about sqrt(n) range buckets. One window sums within each bucket and another sums across
    buckets, so no task processes more than about sqrt(n) rows of one group. ``df`` is scanned three times, so it should
    be read directly from a materialized table.
    """
    sort_key = uniform(F.lit(seed), *key_cols)
    bucketed = df.withColumn(
        "stretch", F.floor(sort_key * (math.isqrt(df.count()) + 1))
    )
    bucket_totals = bucketed.groupBy(group_col, "stretch").agg(
        F.sum(size_col).alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("stretch")
    ) - F.col("total")
    with_offsets = join_aggregate(
        bucketed,
        bucket_totals.select(group_col, "stretch", bucket_offset.alias("base")),
        [group_col, "stretch"],
    )
    bucket_window = (
        Window.partitionBy(group_col, "stretch")
        .orderBy(sort_key, *key_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets.withColumn(
        "start", F.col("base") + F.sum(size_col).over(bucket_window) - F.col(size_col)
    ).drop("stretch", "base")
