"""Parquet directories bucketed and sorted by a key, so that aggregations and joins on it avoid a shuffle.

Spark tracks bucketing only in its catalog. The directories are registered as external tables, which never own the
files, and are registered again in any session where they are missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.schema import Columns, to_ddl, quoted

# A bucket is skewed if it exceeds both this row count and this multiple of the mean bucket size.
OVERFULL_ROWS = 5_000_000
OVERFULL_SHARES = 3


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: rows are hashed by ``key`` into ``count`` buckets. Joined tables should use the same count.

    Each bucket is read by a single task. Once a hot key has skewed a table (``lopsided``), reads therefore fall back
    to plain files, which Spark can split across many tasks.
    """

    key: str
    count: int
    lopsided: bool = False

    def write(self, rows: DataFrame, path: str) -> "Buckets":
        """Write ``rows`` to a new directory, and return the bucket spec with its skew flag updated."""
        spark = rows.sparkSession
        name = f"tallyloom_writing_{uuid4().hex}"
        bucket_id = F.pmod(F.hash(quoted(self.key)), F.lit(self.count))
        # Rebalancing produces a single file for most buckets, but lets several tasks write a large bucket.
        rebalanced = (
            rows.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        rebalanced.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            name, "parquet", path=path
        )
        bucket_sizes = spark.table(name).groupBy(bucket_id).count()
        largest, total = bucket_sizes.selectExpr(
            "nvl(max(count), 0)", "nvl(sum(count), 0)"
        ).first()
        spark.sql(f"DROP TABLE {name}")
        return replace(
            self,
            lopsided=self.lopsided
            or largest > max(OVERFULL_ROWS, OVERFULL_SHARES * total / self.count),
        )

    def read(
        self, spark: SparkSession, columns: Columns, root: str, parts: Sequence[str]
    ) -> DataFrame:
        """Read directories that :meth:`write` created under ``root`` as partitions of one bucketed table."""
        key = quoted(self.key)
        ddl = f"""({to_ddl(columns)}, _part string) USING parquet PARTITIONED BY (_part)
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION {_quote_literal(f"{root}/data")}"""
        name = f"tallyloom_buckets_{sha256(ddl.encode()).hexdigest()[:32]}"
        partitions = (
            f"PARTITION (_part = {_quote_literal(part)}) LOCATION {_quote_literal(f'{root}/{part}')}"
            for part in parts
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {ddl}")
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return spark.sql(
            f"SELECT * EXCEPT (_part) FROM {name} WHERE _part IN ({', '.join(map(_quote_literal, parts))})"
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", r"\\").replace("'", r"\'") + "'"
