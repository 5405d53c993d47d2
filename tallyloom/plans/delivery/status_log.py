"""The order status log, partitioned by quarter for a single year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.delivery.tables import STATUS_LOG
from tallyloom.sources.partitioned import REJECTED, PartitionedLog, quarters


def build_quarterly_log(year: int) -> PartitionedLog:
    """Build a status log definition with one partition per quarter of ``year``."""
    return PartitionedLog(STATUS_LOG, "log_date", quarters(year))


def with_log_date(statuses: DataFrame) -> DataFrame:
    """Add ``log_date``, the partition key of the status log."""
    return statuses.selectExpr("*", "date(status_dt) AS log_date")


def summarize_partitions(log: DataFrame) -> DataFrame:
    """Return the row count, distinct order count and time range of each partition."""
    return log.groupBy("partition_name").agg(
        *_count_aggregates(),
        F.expr("min(status_dt) AS first_dt"),
        F.expr("max(status_dt) AS last_dt"),
    )


def summarize_by_day(log: DataFrame) -> DataFrame:
    """Count rows and distinct orders per partition and day. Rejected rows are grouped under a null date."""
    log_date = F.expr(f"IF(partition_name = '{REJECTED}', NULL, log_date) AS log_date")
    return log.groupBy("partition_name", log_date).agg(*_count_aggregates())


def _count_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT order_id) AS orders"),
    ]
