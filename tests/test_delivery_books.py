"""Tests for the delivery warehouse: bucketing by order, reports, and incremental payment ingestion."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.checks import IntegrityError
from tallyloom.plans.delivery import book_queries, books, queries
from tallyloom.sources.inputs import read_input
from tests.support import InputFolder, get_physical_plan, collect_sorted_rows

MORNING = datetime(2024, 12, 1, 9)
EVENING = datetime(2024, 12, 1, 21)
STATUS_REPORTS = [
    "latest_status",
    "statuses_at_latest_time",
    "unpaid_orders",
    "unpaid_status_rows",
]


def make_order(order_id, *payment_ids):
    return {
        "order_id": order_id,
        "city_id": 1,
        "payments": [(payment_id, Decimal(order_id)) for payment_id in payment_ids],
    }


def make_created_status(order_id):
    return {
        "order_id": order_id,
        "status_id": 1,
        "status_name": "created",
        "status_dt": MORNING,
    }


@pytest.fixture(scope="module")
def books_dir(spark, medium_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("books"))
    queries.store_orders(spark, medium_dir, warehouse_dir, buckets=8)
    return warehouse_dir


@pytest.mark.parametrize("name", STATUS_REPORTS)
def test_bucketed_status_reports_match_source_reports_without_order_shuffle(
    spark, medium_dir, books_dir, name
):
    report_df = getattr(book_queries, name)(spark, books_dir)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        getattr(queries, name)(spark, medium_dir)
    )
    assert set(re.findall(r"Exchange \w+\((\w+)", get_physical_plan(report_df))) <= {
        "city_id"
    }


@pytest.mark.parametrize("max_lookups", [1000, 1])
def test_user_filtered_report_matches_source_report(
    spark, medium_dir, books_dir, monkeypatch, max_lookups
):
    monkeypatch.setattr(books, "MAX_LOOKUPS", max_lookups)
    user_id = (
        read_input(spark, medium_dir, "food_orders").agg(F.mode("user_id")).first()[0]
    )
    user_rows = collect_sorted_rows(
        book_queries.latest_status(spark, books_dir, user_id)
    )
    assert (
        user_rows
        == collect_sorted_rows(queries.latest_status(spark, medium_dir, user_id))
        != []
    )
    assert book_queries.unpaid_orders(spark, books_dir, "nobody").isEmpty()


def test_city_filter_applies_bloom_filter_to_large_status_log(
    spark, medium_dir, books_dir, as_if_large, configure
):
    configure(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        }
    )
    city_df = book_queries.unpaid_orders(spark, books_dir, city_id=1)
    assert (
        collect_sorted_rows(city_df)
        == collect_sorted_rows(queries.unpaid_orders(spark, medium_dir, city_id=1))
        != []
    )
    assert "might_contain" in get_physical_plan(
        city_df
    ) and "hashpartitioning(order_id" not in get_physical_plan(city_df)


def test_order_lookup_prunes_to_one_bucket_per_table(spark, medium_dir, books_dir):
    expected = queries.latest_status(spark, medium_dir).first()
    order_df = book_queries.find_order(spark, books_dir, expected.order_id)
    assert (
        re.findall("SelectedBucketsCount: (.*)", get_physical_plan(order_df))
        == ["1 out of 8"] * 2
    )
    assert collect_sorted_rows(order_df, *expected.asDict()) == [tuple(expected)]


def test_incremental_load_matches_statuses_to_late_arriving_orders_without_duplicating_rows(
    spark, inputs, warehouse, output_dir
):
    inputs.add("food_orders", [make_order(1)])
    inputs.add(
        "order_statuses",
        [make_created_status(order_id) for order_id in (1, 2, 2, None)],
    )
    queries.store_orders(spark, inputs.path, output_dir, buckets=3)
    inputs.add("food_orders", [make_order(2)])
    states_df = queries.store_orders(spark, inputs.path, output_dir)
    assert collect_sorted_rows(
        states_df, "order_id", "status_rows", "latest_rows", "unpaid"
    ) == [(1, 1, 1, True), (2, 2, 2, True)]
    assert "Exchange" not in get_physical_plan(states_df)
    assert (
        warehouse.read("order_statuses").count() == 4
        and warehouse.current().buckets_of("orders").count == 3
    )


def test_booking_payment_reduces_unpaid_count(
    spark, inputs, warehouse, output_dir, stop_before_publishing
):
    inputs.add("food_orders", [make_order(1, None), make_order(2), make_order(3, 70)])
    inputs.add(
        "order_statuses", [make_created_status(order_id) for order_id in (1, 2, 2, 3)]
    )
    queries.add_payments(spark, inputs.path, output_dir)
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        book_queries.book_payment(spark, output_dir, 2, Decimal(50), EVENING)
    assert collect_sorted_rows(book_queries.city_overview(spark, output_dir)) == [
        (1, 2, 3, 3, 1, 1)
    ]

    assert collect_sorted_rows(book_queries.bucket_by_order(spark, output_dir)) == [
        ("order_statuses", 5),
        ("orders", 3),
    ]
    (payment,) = book_queries.book_payment(
        spark, output_dir, 2, Decimal(50), EVENING
    ).collect()
    assert collect_sorted_rows(book_queries.city_overview(spark, output_dir)) == [
        (1, 1, 1, 50, 1, 2)
    ]
    assert collect_sorted_rows(
        book_queries.payment_ranges(spark, output_dir, city_id=1)
    ) == [(1, 50, 1)]
    assert collect_sorted_rows(warehouse.read("payments"), "payment_id")[-1] == (
        payment.payment_id,
    )
    assert warehouse.current().number == 3


def test_payment_with_conflicting_id_is_renumbered(
    spark, tmp_path, warehouse, output_dir, stop_before_publishing
):
    first_batch = InputFolder(tmp_path / "first")
    second_batch = InputFolder(tmp_path / "second")
    first_batch.add("food_orders", [make_order(2, 5), make_order(1, None, 5)])
    second_batch.add("food_orders", [make_order(1, None, 5, None), make_order(3, 6, 9)])
    for _ in range(2):
        queries.take_payments(spark, first_batch.path, output_dir, MORNING)
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.take_payments(spark, second_batch.path, output_dir, EVENING)
    assert collect_sorted_rows(
        queries.take_payments(spark, second_batch.path, output_dir, EVENING).drop(
            "payment_sum"
        )
    ) == [
        (1, 1, 1, None, 6, "booked", 2),
        (1, 2, 1, 5, 5, "kept", 2),
        (1, 3, 2, None, 10, "booked", 2),
        (2, 1, 1, 5, 7, "renumbered", 0),
        (3, 1, 2, 6, 11, "renumbered", 0),
        (3, 2, 2, 9, 9, "kept", 0),
    ]
    assert collect_sorted_rows(
        warehouse.read("order_statuses"), "order_id", "status_dt"
    ) == [(1, MORNING), (1, EVENING)]


def test_migrated_warehouse_supports_reports_but_rejects_legacy_keys(
    spark, inputs, output_dir
):
    inputs.add("food_orders", [make_order(70)])
    inputs.add("order_statuses", [make_created_status(70)])
    queries.renumber_orders(spark, inputs.path, output_dir)
    assert collect_sorted_rows(
        book_queries.latest_status(spark, output_dir), "order_id", "status_name"
    ) == [(1, "created")]
    with pytest.raises(IntegrityError, match="renumbered"):
        queries.add_payments(spark, inputs.path, output_dir)


def test_book_payment_raises_when_warehouse_is_missing(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        book_queries.book_payment(spark, output_dir, 1, Decimal(1))
