"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from tallyloom import cli
from tallyloom.plans.delivery import queries as delivery
from tallyloom.plans.payroll import queries as payroll
from tests.support import collect_sorted_rows


def test_job_parameters_become_typed_options():
    parser = cli.build_parser()
    args = parser.parse_args(
        "payroll close-month --data-dir in --output-dir out --month 2025-02-01".split()
    )
    assert (args.job, args.output_dir, args.month) == (
        payroll.close_month,
        "out",
        date(2025, 2, 1),
    )
    assert parser.parse_args(
        "delivery retype-users --data-dir in --strict".split()
    ).strict
    assert parser.parse_args(
        "delivery users-by-surname --data-dir in --surnames A B".split()
    ).surnames == ["A", "B"]


def test_data_dir_is_required():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["cars", "month-prices"])


def test_job_writes_output_to_result_dir(spark, small_dir, tmp_path):
    cli.main(
        [
            "delivery",
            "unpaid-orders",
            "--data-dir",
            small_dir,
            "--city-id",
            "1",
            "--result-dir",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(delivery.unpaid_orders(spark, small_dir, 1))


def test_warehouse_jobs_accept_typed_options_without_data_dir():
    argv = "delivery-books book-payment --books-dir books --order-id 7 --payment-sum 10.05".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.books_dir, args.order_id, args.payment_sum) == (
        "books",
        7,
        Decimal("10.05"),
    )


def test_list_option_values_are_converted_to_element_type():
    argv = "rail-books delete-stations --books-dir books --station-codes 13001 13002 --cascade".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.station_codes, args.cascade) == ([13001, 13002], True)
