"""Deduplication, top-N and aggregate filters. Rows are reduced within each partition before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.schema import quoted


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols``, including nulls, from the row with the highest ``sequence_col`` for each key.

    Rows with the same key and sequence number must be exact duplicates.
    """
    return df.groupBy(*key_cols).agg(
        *(F.max_by(name, sequence_col).alias(name) for name in value_cols)
    )


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key`, but use the row with the lowest ``sequence_col``."""
    return df.groupBy(*key_cols).agg(
        *(F.min_by(name, sequence_col).alias(name) for name in value_cols)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, with the row number in a leading ``place`` column.

    Only the limited rows are moved to a single partition.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def filter_max_rows(df: DataFrame, measure_col: str) -> DataFrame:
    """Return all rows with the maximum ``measure_col``. Equivalent to dense rank 1, without a global sort."""
    return df.filter(F.col(measure_col).eqNullSafe(df.agg(F.max(measure_col)).scalar()))


def filter_above_mean(df: DataFrame, measure_col: str) -> DataFrame:
    """Return rows whose integer ``measure_col`` is strictly above the exact mean. Nulls count as zero in the mean."""
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    sum_sql = f"sum(CAST({quoted(measure_col)} AS decimal(20,0)))"
    mean_floor_df = df.selectExpr(
        f"({sum_sql} - pmod({sum_sql}, count(*))) div count(*)"
    )
    return df.filter(F.col(measure_col) > mean_floor_df.scalar())
