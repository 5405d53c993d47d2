"""Streaming queries produce the same tables regardless of arrival order, batch boundaries and restarts."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans.delivery.payments import book_payments, get_pending_payments
from tallyloom.plans.delivery.status_log import build_quarterly_log
from tallyloom.plans.payroll import rates
from tallyloom.sources.inputs import stream_input
from tallyloom.streaming import batches, queries, sql
from tallyloom.streaming.delivery import CITY_SALES
from tests.support import assert_matches_sql, collect_sorted_rows, table

STREAMS = [
    (queries.log_work, sql.ENTRY_OUTCOMES, "work_logs", ["projects", "employees"]),
    (queries.rate_history, sql.RATE_HISTORY, "projects", ["employees"]),
    (queries.add_payments, sql.BOOKED_PAYMENTS, "food_orders", []),
    (queries.latest_status, sql.CURRENT_STATUSES, "order_statuses", []),
    (queries.ingest_status_log, sql.DAILY_LOG_SUMMARY, "order_statuses", []),
    (queries.city_sales, sql.CITY_SALES, "food_orders", []),
    (queries.couplings, sql.CURRENT_COUPLINGS, "rail_feed", []),
]


def remove_checkpoint_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit so Spark replays it, simulating a crash between publish and commit."""
    for commit_file in Path(output_dir).glob(f"streams/*/commits/*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    ("job", "expected", "arriving", "standing"),
    STREAMS,
    ids=[job.__name__ for job, *_ in STREAMS],
)
def test_stream_matches_sql_with_out_of_order_input_and_restarts(
    spark,
    rough_dir,
    inputs,
    warehouse,
    output_dir,
    stop_before_publishing,
    job,
    expected,
    arriving,
    standing,
):
    for table_name in standing:
        inputs.add(table_name, pq.read_table(f"{rough_dir}/{table_name}.parquet"))
    rows = pq.read_table(f"{rough_dir}/{arriving}.parquet")
    indices = np.random.default_rng(1).permutation(rows.num_rows)
    first, second, late_rows = (
        rows.take(part)
        for part in np.split(indices, [len(indices) // 2, -len(indices) // 50])
    )

    inputs.add(arriving, first)
    job(spark, inputs.path, output_dir)
    remove_checkpoint_commit(output_dir, 0)
    inputs.add(arriving, second)
    stop_before_publishing()
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        job(spark, inputs.path, output_dir)
    inputs.add(arriving, late_rows)
    result_df = job(spark, inputs.path, output_dir)

    assert warehouse.current().number == 3
    warehouse.expose("streamed")
    for view in warehouse.current().views:
        assert collect_sorted_rows(
            spark.table(f"streamed.{view}")
        ) == collect_sorted_rows(warehouse.read(view))
    assert_matches_sql(result_df.drop("payment_id"), expected, rough_dir)
    for df in (result_df, build_quarterly_log(2024).read_all(warehouse.current())):
        for key in {"payment_id", "log_id"} & set(df.columns):
            assert df.filter(f"{key} > 0").select(key).distinct().count() == df.count()


def test_late_rate_change_can_remove_existing_history_steps(spark, inputs, output_dir):
    def ingest_rate_change(day, percent):
        changes = json.dumps([{"employee_id": "a", "rate_change": percent}])
        inputs.add(
            "projects",
            [
                {
                    "id": str(9 - day),
                    "reviewed_at": datetime(2024, 7, day),
                    "rate_changes": changes,
                }
            ],
        )
        return collect_sorted_rows(
            queries.rate_history(spark, inputs.path, output_dir),
            "step",
            "rate",
            "from_date",
        )

    inputs.add("employees", [{"id": "a", "rate": 1000}])
    ingest_rate_change(3, -10)
    assert ingest_rate_change(2, -10) == [
        (1, 900, date(2024, 7, 2)),
        (2, 810, date(2024, 7, 3)),
    ]
    assert ingest_rate_change(1, -60) == [(1, 500, date(2024, 7, 1))]


def test_small_batches_are_readable_before_compaction(spark, warehouse):
    totals = replace(CITY_SALES, merge_share=100, max_waiting=3)
    sale_df = table(
        spark,
        "order_day date, city_name string, order_count bigint, sales_total int",
        [(date(2024, 1, 1), "A", 1, 5)],
    )
    for batch_count, expected_parts in enumerate([1, 2, 3, 1, 2], start=1):
        with warehouse.change() as transaction:
            totals.upsert(transaction, sale_df)
        assert len(transaction.tables["city_sales_batches"].parts) == expected_parts
        assert collect_sorted_rows(
            warehouse.read("city_sales"), "order_count", "sales_total"
        ) == [(batch_count, 5 * batch_count)]


def test_running_stream_ingests_new_files_and_compacts_parts(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    inputs.add("food_orders", [{"order_id": 0, "payments": [None]}])
    pending_df = get_pending_payments(
        stream_input(spark, inputs.path, "food_orders", files_per_batch=1)
    )
    query = batches.start_micro_batches(
        pending_df, warehouse, "payments", book_payments, every="100 milliseconds"
    )
    try:
        for order_id in range(1, 4):
            inputs.add("food_orders", [{"order_id": order_id, "payments": [None]}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read("payments"), "order_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert warehouse.current().number == 4
    assert len(warehouse.current().tables["payments"].parts) <= 2


def test_rate_history_updates_incrementally_and_replays_only_for_late_changes(
    spark, inputs, output_dir, monkeypatch
):
    def ingest_rate_change(day, percent):
        changes = json.dumps([{"employee_id": "a", "rate_change": percent}])
        inputs.add(
            "projects",
            [
                {
                    "id": str(9 - day),
                    "reviewed_at": datetime(2024, 7, day),
                    "rate_changes": changes,
                }
            ],
        )
        return collect_sorted_rows(
            queries.rate_history(spark, inputs.path, output_dir), "step", "rate"
        )

    def spy_rate_steps(employees, changes):
        change_counts.append(changes.count())
        return original_rate_steps(employees, changes)

    def get_checkpoint_paths():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    change_counts = []
    original_rate_steps = rates.rate_steps
    initial_checkpoints = get_checkpoint_paths()
    monkeypatch.setattr(rates, "rate_steps", spy_rate_steps)
    inputs.add("employees", [{"id": "a", "rate": 1000}])
    ingest_rate_change(2, 10)
    assert ingest_rate_change(3, 10) == [(1, 1100), (2, 1210)]
    assert ingest_rate_change(1, 100) == [(1, 2000), (2, 2200), (3, 2420)]
    assert ingest_rate_change(4, 10)[-2:] == [(3, 2420), (4, 2662)]
    assert (
        change_counts == [1, 1, 3, 1] and get_checkpoint_paths() == initial_checkpoints
    )
