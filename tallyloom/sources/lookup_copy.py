"""A projection of a large table optimized for point lookups, similar to a covering index."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.schema import Columns, to_ddl
from tallyloom.sources.files import Folder


@dataclass(frozen=True)
class LookupCopy:
    """A copy of ``columns`` stored at ``path``. The first column is the lookup key.

    Rows are hash-partitioned by key into ``buckets`` directories and sorted within each. A lookup lists one partition
    and uses Parquet statistics to skip row groups. The bucket count must be the same for reads and writes.
    """

    path: str
    columns: Columns
    buckets: int = 16

    def is_written(self, spark: SparkSession) -> bool:
        """Return whether a complete copy exists at the path."""
        return Folder(spark, self.path).holds("_SUCCESS")

    def write(self, df: DataFrame) -> None:
        """Write the copy; the path must be new. Range partitioning on all columns spreads hot keys across files."""
        sort_cols = ["bucket", *self.columns]
        lookup_df = df.select(
            self._bucket(F.col(self._key)).alias("bucket"), *self.columns
        )
        lookup_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        ).write.partitionBy("bucket").parquet(self.path)

    def find(self, spark: SparkSession, key: Any) -> DataFrame:
        """Return the rows matching ``key``."""
        df = spark.read.schema(to_ddl({**self.columns, "bucket": "int"})).parquet(
            self.path
        )
        return df.filter(
            (F.col("bucket") == self._bucket(F.lit(key))) & (F.col(self._key) == key)
        ).drop("bucket")

    @property
    def _key(self) -> str:
        return next(iter(self.columns))

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.hash(key.cast(self.columns[self._key])), F.lit(self.buckets))
