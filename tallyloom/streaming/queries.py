"""Entry points for streaming jobs over a directory of input tables.

Each job processes the files that have arrived since its last run with the same ``output_dir`` and returns the updated
result. If ``every`` is a trigger interval, such as ``"1 minute"``, the job runs until stopped. If ``output_dir`` is
omitted, the tables are written to a temporary warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.delivery import payments, status_log
from tallyloom.plans.delivery.tables import PAYMENTS, STATUSES
from tallyloom.plans.payroll import entries
from tallyloom.plans.payroll.tables import LOGS, REFUSED_ENTRIES
from tallyloom.sources.inputs import read_input, read_inputs, stream_input
from tallyloom.sources.warehouse import Version, open_warehouse
from tallyloom.streaming import delivery, payroll, rail
from tallyloom.streaming.batches import BatchJob, start_micro_batches


def log_work(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate, flag and load work entries as they arrive."""
    projects, employees = read_inputs(spark, data_dir, "projects", "employees")
    stream_df = entries.filter_pending_entries(
        stream_input(spark, data_dir, "work_logs")
    )
    batch_fn = partial(entries.post_entries, projects=projects, employees=employees)
    version = _run_stream(stream_df, output_dir, "work-entries", batch_fn, every)
    return entries.union_entry_outcomes(
        version.read_or_empty(LOGS), version.read_or_empty(REFUSED_ENTRIES)
    )


def rate_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the rate history from incoming pay reviews, which may arrive out of order."""
    batch_fn = partial(
        payroll.revise_history, employees=read_input(spark, data_dir, "employees")
    )
    version = _run_stream(
        stream_input(spark, data_dir, "projects"),
        output_dir,
        "pay-reviews",
        batch_fn,
        every,
    )
    return version.read_or_empty(payroll.CURRENT_HISTORY)


def add_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record incoming payment requests, each with its paid status."""
    stream_df = payments.get_pending_payments(
        stream_input(spark, data_dir, "food_orders")
    )
    version = _run_stream(
        stream_df, output_dir, "payments", payments.book_payments, every
    )
    return payments.with_paid_status_count(
        version.read_or_empty(PAYMENTS), version.read_or_empty(STATUSES)
    )


def latest_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each order's latest status and paid flag as status rows arrive."""
    stream_df = stream_input(spark, data_dir, "order_statuses")
    version = _run_stream(
        stream_df, output_dir, "current-statuses", delivery.track_statuses, every
    )
    return version.read_or_empty(delivery.CURRENT_STATUSES.table)


def ingest_status_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    year: int = 2024,
) -> DataFrame:
    """Append incoming status rows to quarterly partitions and return a daily summary of each partition."""
    log = status_log.build_quarterly_log(year)
    stream_df = status_log.with_log_date(
        stream_input(spark, data_dir, "order_statuses")
    )
    return status_log.summarize_by_day(
        log.read_all(
            _run_stream(stream_df, output_dir, "status-log", log.append, every)
        )
    )


def city_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each city's daily order count and sales total as orders arrive."""
    stream_df = stream_input(spark, data_dir, "food_orders").select(
        "order_dt", "city_name", "final_cost"
    )
    version = _run_stream(
        stream_df, output_dir, "city-sales", delivery.count_sales, every
    )
    return version.read_or_empty(delivery.CITY_SALES.table)


def couplings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update car-to-train couplings, handling late and duplicate messages."""
    stream_df = stream_input(spark, data_dir, "rail_feed")
    version = _run_stream(
        stream_df, output_dir, "couplings", rail.track_couplings, every
    )
    return version.read_or_empty(rail.CURRENT_COUPLINGS.table)


def _run_stream(
    stream_df: DataFrame,
    output_dir: str | None,
    name: str,
    batch_fn: BatchJob,
    every: str | None,
) -> Version:
    warehouse = open_warehouse(stream_df.sparkSession, output_dir)
    start_micro_batches(stream_df, warehouse, name, batch_fn, every).awaitTermination()
    return warehouse.current()
