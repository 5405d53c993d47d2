"""Tests for the delivery service's migrations, order and payment loads, lookups and estimates."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.checks import IntegrityError
from tallyloom.plans.delivery import orders, profiling, queries, views
from tallyloom.plans.delivery.estimates import predict_unpaid_risk
from tallyloom.plans.delivery.tables import ORDERS
from tallyloom.plans.recipes import grouping
from tallyloom.sources.inputs import read_input
from tallyloom.sources.loading import get_next_key
from tests.support import (
    InputFolder,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
)

MORNING = datetime(2024, 12, 1, 9)
EVENING = datetime(2024, 12, 1, 21)


def make_status(order_id, status_id, status_dt, status_name="named"):
    return {
        "order_id": order_id,
        "status_id": status_id,
        "status_dt": status_dt,
        "status_name": status_name,
    }


def test_strict_migration_rolls_back_and_lenient_migration_drops_reports(
    spark, small_dir, inputs, warehouse, output_dir
):
    stored_report = collect_sorted_rows(
        queries.taste_by_age(spark, small_dir, output_dir)
    )
    inputs.add("food_users", [{"city_id": " 7 ", "gender": "Male ", "birth_date": ""}])
    with pytest.raises(IntegrityError, match="Male"):
        queries.retype_users(spark, inputs.path, output_dir, strict=True)
    assert (
        collect_sorted_rows(queries.taste_by_age(spark, inputs.path, output_dir))
        == stored_report
    )

    migrated_df = queries.retype_users(spark, inputs.path, output_dir)
    assert collect_sorted_rows(migrated_df, "city_id", "bad_columns") == [
        (7, "gender,birth_date")
    ]
    assert collect_sorted_rows(
        warehouse.read("failed_user_values").drop("user_id")
    ) == [("birth_date", ""), ("gender", "Male ")]
    assert "reports.taste_by_age" not in warehouse.current().tables


@pytest.mark.parametrize(
    ("today", "days_until"), [(date(2023, 2, 28), 1), (date(2024, 3, 1), -1)]
)
def test_leap_day_birthday_matches_in_leap_and_non_leap_years(
    spark, inputs, today, days_until
):
    inputs.add(
        "food_users",
        [
            {"city_id": "1", "birth_date": birth_date}
            for birth_date in ("2000-02-29", "2000-03-09")
        ],
    )
    assert collect_sorted_rows(
        queries.birthdays_near(spark, inputs.path, today), "days_until"
    ) == [(days_until,)]


def test_orphan_statuses_are_not_joined_to_renumbered_orders(
    spark, inputs, warehouse, output_dir
):
    inputs.add("food_orders", [{"order_id": 30}, {"order_id": 20}])
    inputs.add(
        "order_statuses",
        [make_status(order_id, 1, MORNING) for order_id in (30, 30, 1, None)],
    )
    for _ in range(2):
        renumbered_df = queries.renumber_orders(spark, inputs.path, output_dir)
        assert collect_sorted_rows(
            renumbered_df, "old_order_id", "order_id", "status_rows"
        ) == [(20, 1, 0), (30, 2, 2)]
    assert collect_sorted_rows(warehouse.read("orphan_statuses"), "order_id") == [
        (None,),
        (1,),
    ]
    assert get_next_key(warehouse.current(), ORDERS) == 3


@pytest.mark.parametrize(("stored", "first_key"), [([], 1), ([50], 51), ([-9], -8)])
def test_appended_order_keys_start_after_max_existing_key(
    spark, inputs, warehouse, stored, first_key
):
    new_orders = [
        {"order_id": 1, "order_dt": EVENING},
        {"order_id": 2, "order_dt": MORNING},
    ]
    inputs.add("food_orders", [*new_orders, *({"order_id": key} for key in stored)])
    orders_df = read_input(spark, inputs.path, "food_orders")
    with warehouse.change() as initial_txn:
        orders.initialize_traced_orders(
            initial_txn, orders_df.filter("order_dt IS NULL")
        )
    with warehouse.change() as append_txn:
        orders.append_orders(append_txn, orders_df.filter("order_dt IS NOT NULL"))
    appended_df = orders.flag_appended_orders(initial_txn, append_txn).filter(
        "appended"
    )
    assert collect_sorted_rows(appended_df, "order_id", "source_order_id") == [
        (first_key, 2),
        (first_key + 1, 1),
    ]


def test_add_payments_is_idempotent(
    spark, inputs, warehouse, output_dir, stop_before_publishing
):
    inputs.add(
        "food_orders",
        [{"order_id": 1, "payments": [(None, Decimal(5)), (70, Decimal(5)), None]}],
    )
    inputs.add("order_statuses", [make_status(1, 2, MORNING)])
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.add_payments(spark, inputs.path, output_dir)
    new_payments_df = queries.add_payments(spark, inputs.path, output_dir)
    assert collect_sorted_rows(
        new_payments_df, "payment_no", "paid_rows", F.col("payment_id") > 70
    ) == [(1, 3, True), (3, 3, True)]
    assert queries.add_payments(spark, inputs.path, output_dir).isEmpty()
    assert (
        warehouse.read("payments").count()
        == warehouse.read("order_statuses").count()
        == 3
    )


def test_latest_status_and_unpaid_query_variants_differ_as_documented(spark, inputs):
    inputs.add(
        "food_orders", [{"order_id": order_id, "city_id": 1} for order_id in (1, 2, 3)]
    )
    tied_statuses = [
        make_status(1, 1, MORNING, "first"),
        make_status(1, 3, EVENING, "low"),
        make_status(1, 4, EVENING, "high"),
    ]
    inputs.add(
        "order_statuses",
        [
            *tied_statuses,
            make_status(2, 2, None, "untimed"),
            make_status(2, 9, EVENING, None),
            make_status(2, 1, MORNING),
        ],
    )
    assert collect_sorted_rows(
        queries.latest_status(spark, inputs.path), "status_name"
    ) == [("high",), ("untimed",)]
    assert collect_sorted_rows(
        queries.statuses_at_latest_time(spark, inputs.path), "status_name"
    ) == [("high",), ("low",)]
    assert collect_sorted_rows(queries.unpaid_orders(spark, inputs.path)) == [(1, 1)]
    assert collect_sorted_rows(queries.unpaid_status_rows(spark, inputs.path)) == [
        (1, 3)
    ]


@pytest.mark.parametrize(
    ("report", "parameter", "column"),
    [
        (queries.latest_status, "user_id", "user_id"),
        (queries.statuses_at_latest_time, "user_id", "user_id"),
        (queries.order_counts, "user_id", "user_id"),
        (queries.unpaid_orders, "city_id", "city_id"),
        (queries.payment_ranges, "city_id", "city_id"),
        (queries.birthday_users, "city_id", "city_id"),
        (queries.users_born_near, "city_id", "city_id"),
        (queries.city_partners, "city_name", "city_name"),
        (queries.visitor_timelines, "visitor", "user_id"),
    ],
)
def test_filter_returns_subset_of_full_report(
    spark, medium_dir, report, parameter, column
):
    full_df = report(spark, medium_dir)
    filter_value = full_df.agg(F.min(column)).first()[0]
    filtered_df = report(spark, medium_dir, **{parameter: filter_value})
    assert (
        collect_sorted_rows(filtered_df)
        == collect_sorted_rows(full_df.filter(F.col(column) == filter_value))
        != []
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (queries.order_time, "EqualTo(order_id,153)"),
        (queries.dishes_by_prefix, "StringStartsWith(dish_name,salat)"),
        (queries.logs_on_day, "GreaterThanOrEqual(ts,2024-01-15T00:00)"),
        (queries.unpaid_orders, "ReadSchema: struct<order_id:bigint,status_id:int>"),
        (queries.order_counts, "ReadSchema: struct<user_id:string>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, report, expected
):
    assert expected in get_physical_plan(report(spark, small_dir))


def test_sql_on_flat_tables_matches_report(spark, small_dir):
    views.register_flat_tables(spark, small_dir)
    sql_df = spark.sql(
        """SELECT city_id, max(payment_sum), min(payment_sum) FROM orders LEFT JOIN payments USING (order_id)
           WHERE city_id IS NOT NULL GROUP BY city_id"""
    )
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        queries.payment_ranges(spark, small_dir)
    )
    assert not any(
        spark.table(name).isEmpty()
        for name in views.build_flat_tables(spark, small_dir)
    )


def test_date_range_is_half_open_and_requires_day_first_format(spark, inputs):
    inputs.add(
        "food_orders",
        [
            {"order_id": 1, "order_dt": MORNING, "city_name": "A"},
            {"order_id": 2, "order_dt": EVENING, "city_name": "B"},
        ],
    )
    ranks_df = queries.city_ranks(
        spark, inputs.path, "01.12.2024 09-00-00", "01.12.2024 21:00:00"
    )
    assert collect_sorted_rows(ranks_df, "city_name") == [("A",)]
    with pytest.raises(ValueError, match="day-first"):
        queries.city_ranks(spark, inputs.path, "2024-12-01", "02.12.2024")


def test_null_ordering_matches_reference_sql(spark, rough_dir):
    expected = run_sql(grouping.EMPLOYEES_BY_RATE, rough_dir)["id"].to_pylist()
    assert [
        row.id for row in grouping.employees_by_rate(spark, rough_dir).collect()
    ] == expected


def test_active_user_estimates_are_close_to_exact_counts(spark, large_dir):
    exact_counts = run_sql(
        """SELECT city_id, date_trunc('month', order_dt)::DATE, count(*), count(DISTINCT user_id) FROM food_orders
           WHERE city_id IS NOT NULL AND order_dt IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        large_dir,
    )
    estimates = collect_sorted_rows(queries.active_users(spark, large_dir))
    for estimated, exact in zip(
        estimates, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert estimated[:3] == exact[:3] and estimated[3] == pytest.approx(
            exact[3], rel=0.03, abs=1
        )


@pytest.mark.parametrize("null_share", [0, 0.1])
def test_unpaid_orders_get_higher_risk_scores(spark, large_dir, null_share):
    orders_df = read_input(spark, large_dir, "food_orders")
    columns_with_nulls = {
        name: F.when(F.rand(seed) >= null_share, orders_df[name])
        for seed, name in enumerate(orders_df.columns[1:])
    }
    statuses_df = read_input(spark, large_dir, "order_statuses")
    predictions = predict_unpaid_risk(
        orders_df.withColumns(columns_with_nulls), statuses_df, date(2024, 10, 1)
    ).collect()
    unpaid_scores, paid_scores = (
        np.array([row.risk for row in predictions if row.unpaid is label])
        for label in (True, False)
    )
    assert len(predictions) >= 1000
    assert all(0 < row.risk < 1 for row in predictions)
    assert (np.sign(unpaid_scores[:, None] - paid_scores).mean() + 1) / 2 >= 0.65


def test_holdout_orders_do_not_leak_into_risk_model(spark, inputs):
    inputs.add(
        "food_orders",
        [
            {"order_id": 1, "order_dt": MORNING, "device_type": "Desktop"},
            {"order_id": 2, "order_dt": EVENING},
        ],
    )
    inputs.add("order_statuses", [make_status(1, None, None), make_status(2, 2, None)])
    assert collect_sorted_rows(queries.unpaid_risks(spark, inputs.path)) == [
        (1, True, 0.5),
        (2, False, 0.5),
    ]


def test_statements_rank_by_total_time_ignoring_floating_point_error(spark):
    executions_df = table(
        spark,
        "statement string, run_time double, row_count bigint",
        [("b", 0.1, 1), ("b", 0.2, 2), ("a", 0.3, 5), ("c", 0.25, 0)],
    )
    slowest_df = profiling.get_slowest_statements(executions_df, places=2)
    assert collect_sorted_rows(
        slowest_df, "place", "statement", "calls", "total_rows"
    ) == [(1, "a", 1, 5), (2, "b", 2, 3)]


def test_profile_workload_logs_written_row_counts(
    spark, small_dir, warehouse, output_dir
):
    slowest = collect_sorted_rows(
        queries.profile_workload(spark, small_dir, output_dir), "place", "total_time"
    )
    executions = warehouse.read("executions").collect()
    assert len(executions) == 15
    assert slowest == list(
        enumerate(
            sorted((row.run_time for row in executions), reverse=True)[:5], start=1
        )
    )
    assert all(
        warehouse.read(f"reports.{row.statement}").count() == row.row_count
        for row in executions
    )


def test_second_batch_loads_its_recorded_payments_and_statuses(
    spark, tmp_path, warehouse, output_dir
):
    def load_batch(order_id, recorded_payment_id):
        batch = InputFolder(tmp_path / f"order-{order_id}")
        batch.add(
            "food_orders",
            [
                {
                    "order_id": order_id,
                    "payments": [(recorded_payment_id, Decimal(1)), (None, Decimal(2))],
                }
            ],
        )
        batch.add("order_statuses", [make_status(order_id, 2, MORNING)])
        return collect_sorted_rows(
            queries.add_payments(spark, batch.path, output_dir),
            "payment_id",
            "paid_rows",
        )

    ((first_id, _),) = load_batch(1, 5)
    ((second_id, paid_rows),) = load_batch(2, first_id + 1)
    assert second_id > first_id + 1 > 6 and paid_rows == 2
    with pytest.raises(IntegrityError, match="taken"):
        load_batch(3, second_id)
    assert collect_sorted_rows(warehouse.read("payments"), "payment_id") == [
        (5,),
        (first_id,),
        (first_id + 1,),
        (second_id,),
    ]


def test_migration_is_atomic_and_idempotent(
    spark, inputs, warehouse, output_dir, stop_before_publishing
):
    inputs.add(
        "food_orders",
        [
            {
                "order_id": 70,
                "payments": [(None, Decimal(2))],
                "order_items": [("dish", 1)],
            }
        ],
    )
    inputs.add("order_statuses", [make_status(70, 1, None), make_status(1, 1, MORNING)])
    for name in ("food_users", "dishes"):
        inputs.add(name, [])
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.migrate(spark, inputs.path, output_dir)
    assert not warehouse.current().tables
    for _ in range(2):
        assert collect_sorted_rows(queries.migrate(spark, inputs.path, output_dir)) == [
            (70, 1, 0, 1, 1, 2, 1, 1)
        ]
    assert warehouse.version(1).tables == warehouse.version(2).tables
    assert collect_sorted_rows(warehouse.read("orphan_statuses"), "order_id") == [(1,)]


def test_migration_preserves_previous_year_status_log(spark, inputs, output_dir):
    inputs.add("food_orders", [{"order_id": 70}])
    inputs.add("order_statuses", [make_status(70, 1, MORNING)])
    for name in ("food_users", "dishes"):
        inputs.add(name, [])
    migrated_df = queries.migrate(
        spark, inputs.path, output_dir, run_time=datetime(2025, 1, 15)
    )
    assert collect_sorted_rows(migrated_df, "logged_statuses", "rejected_statuses") == [
        (1, 0)
    ]


def test_add_orders_skips_already_loaded_orders(spark, inputs, output_dir):
    inputs.add("food_orders", [{"order_id": 70}])
    queries.add_orders(spark, inputs.path, output_dir)
    inputs.add("food_orders", [{"order_id": 30}])
    orders_df = queries.add_orders(spark, inputs.path, output_dir)
    assert collect_sorted_rows(
        orders_df, "source_order_id", "order_id", "appended"
    ) == [(30, 2, True), (70, 1, False)]


def test_status_reports_scan_once_and_filter_before_aggregating(spark, small_dir):
    plan_lines = get_physical_plan(
        queries.statuses_at_latest_time(spark, small_dir)
    ).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line]
    assert sum("status_dt" in scan for scan in scans) == 1
    single_city_plan = get_physical_plan(
        queries.unpaid_orders(spark, small_dir, city_id=1)
    )
    assert single_city_plan.index("partial_max") < single_city_plan.index("LeftSemi")
