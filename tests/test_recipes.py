"""Tests for recipes, covering hand-computed cases and reruns against an existing warehouse."""

from datetime import date, datetime
from decimal import Decimal

from tallyloom.plans.recipes import computing, selecting, storing
from tests.support import collect_sorted_rows

NOW = datetime(2024, 12, 20)


def test_counters_may_exceed_32_bits(spark, inputs):
    inputs.add("events", [{"event_id": 1, "props": '{"k": 3000000000}'}])
    assert collect_sorted_rows(computing.event_counters(spark, inputs.path)) == [
        (1, 3_000_000_000)
    ]


def test_out_of_range_hours_and_future_dates_with_null_hours_are_anomalies(
    spark, inputs
):
    logs = [{"work_hours": hours} for hours in (0, 1, 12, 13, None)] + [
        {"work_date": date(2025, 1, 1)}
    ]
    inputs.add(
        "work_logs",
        [{**log, "required_review": False, "logged_at": NOW} for log in logs],
    )
    assert collect_sorted_rows(
        selecting.unflagged_anomalies(spark, inputs.path), "work_hours"
    ) == [(None,), (0,), (13,)]


def test_open_project_hours_ignores_entries_with_null_is_paid(spark, inputs):
    inputs.add("projects", [{"id": "p", "estimated_time": 10, "is_active": True}])
    inputs.add(
        "work_logs",
        [
            {"project_id": "p", "work_hours": 3, "is_paid": is_paid}
            for is_paid in (False, None)
        ],
    )
    assert collect_sorted_rows(storing.open_project_hours(spark, inputs.path)) == [
        ("p", 7)
    ]


def test_materialized_view_is_stale_until_rebuilt(spark, inputs, output_dir):
    sales = []
    for rebuild in (False, False, True):
        inputs.add("food_orders", [{"order_id": len(sales), "final_cost": Decimal(1)}])
        sales += collect_sorted_rows(
            storing.device_sales(spark, inputs.path, output_dir, rebuild), "sales"
        )
    assert sales == [(1,), (1,), (3,)]


def test_recreating_table_replaces_existing_rows(spark, inputs, output_dir):
    for dish_count in (1, 2):
        inputs.add("dishes", [{"object_id": str(dish_count), "rest_id": "r"}])
        assert collect_sorted_rows(
            storing.partner_directory(spark, inputs.path, output_dir)
        ) == [("r", None, dish_count)]
