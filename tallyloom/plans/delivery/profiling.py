"""Workload profiling to find the slowest statements."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import top_n
from tallyloom.schema import Table
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import Warehouse

EXECUTIONS = Table(
    "executions", {"statement": "string", "run_time": "double", "row_count": "bigint"}
)


def get_slowest_statements(executions: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` statements by total run time, given a log with one row per execution."""
    stats = executions.groupBy("statement").agg(
        F.expr("count(*) AS calls"),
        F.expr("sum(run_time) AS total_time"),
        F.expr("min(run_time) AS min_time"),
        F.expr("max(run_time) AS max_time"),
        F.expr("avg(run_time) AS mean_time"),
        F.expr("sum(row_count) AS total_rows"),
    )
    # Floating-point sums depend on summation order, so round them to keep the ranking stable.
    return top_n(stats, [F.round("total_time", 6).desc(), "statement"], places)


def run_workload(
    warehouse: Warehouse, workload: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run and write each report, log its elapsed seconds and row count, and return the log, including earlier runs.

    Reports run sequentially so that resource contention does not distort their timings.
    """
    with warehouse.change() as txn:
        durations = {}
        for name, build_report in workload.items():
            start_time = time.perf_counter()
            txn.replace(f"reports.{name}", build_report())
            durations[name] = time.perf_counter() - start_time
        row_counts = txn.row_counts(
            {name: f"reports.{name}" for name in workload}
        ).collect()
        executions = [
            (name, durations[name], row_count) for name, row_count in row_counts
        ]
        txn.append(EXECUTIONS, from_rows(txn.spark, executions, EXECUTIONS.columns))
    return txn.read(EXECUTIONS.name)
