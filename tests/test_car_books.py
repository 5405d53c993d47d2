"""Tests for reports on the car shop warehouse tables. All names and phone numbers are fictitious."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyloom.plans.cars import book_queries, queries, sql
from tests.support import (
    InputFolder,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_cars import make_sale

REPORTS = [
    "null_consumption_share",
    "brand_year_prices",
    "month_prices",
    "purchase_lists",
    "country_price_ranges",
    "names_with_phone_prefix",
]


@pytest.fixture(scope="module")
def books_dir(spark, medium_dir, tmp_path_factory):
    """Load the sales export in two overlapping batches and return the warehouse path."""
    base_dir = tmp_path_factory.mktemp("shop")
    export = pq.read_table(f"{medium_dir}/car_sales_raw.parquet").sort_by("id")
    for name, rows in {
        "first": export[: len(export) // 2],
        "second": export[len(export) // 3 :],
    }.items():
        batch = InputFolder(base_dir / name)
        batch.add("car_sales_raw", rows)
        queries.add_sales(spark, batch.path, str(base_dir / "books"))
    return str(base_dir / "books")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_include_all_batches(spark, medium_dir, books_dir, name):
    assert_matches_sql(
        getattr(book_queries, name)(spark, books_dir),
        getattr(sql, name.upper()),
        medium_dir,
    )


def test_filters_return_subset_of_full_report_and_year_is_pushed_down(
    spark, books_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    all_rows = collect_sorted_rows(book_queries.brand_year_prices(spark, books_dir))
    assert (
        collect_sorted_rows(
            book_queries.brand_year_prices(spark, books_dir, *all_rows[-1][:2])
        )
        == all_rows[-1:]
    )
    buyer = book_queries.purchase_lists(spark, books_dir).first()
    assert book_queries.purchase_lists(
        spark, books_dir, buyer.person_name
    ).collect() == [buyer]
    monthly_df = book_queries.month_prices(spark, books_dir, 2022)
    assert (
        collect_sorted_rows(monthly_df)
        == collect_sorted_rows(
            book_queries.month_prices(spark, books_dir).filter("sale_year = 2022")
        )
        != []
    )
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in get_physical_plan(monthly_df)


def test_materialized_reports_refresh_on_update_or_on_demand(
    spark, inputs, warehouse, output_dir
):
    inputs.add("car_sales_raw", [make_sale(1)])
    assert collect_sorted_rows(queries.update_shop(spark, inputs.path, output_dir)) == [
        ("Acme", 2023, 900)
    ]
    assert warehouse.current().number == 1

    inputs.add(
        "car_sales_raw",
        [make_sale(2, price=Decimal(100), sale_date=date(2023, 12, 31))],
    )
    queries.add_sales(spark, inputs.path, output_dir)
    assert collect_sorted_rows(
        book_queries.brand_year_prices(spark, output_dir, year=2023)
    ) == [("Acme", 2023, 500)]
    assert collect_sorted_rows(warehouse.read("reports.brand_year_prices")) == [
        ("Acme", 2023, 900)
    ]
    assert (
        dict(book_queries.refresh_reports(spark, output_dir).collect())[
            "reports.month_prices"
        ]
        == 2
    )
    assert collect_sorted_rows(warehouse.read("reports.brand_year_prices")) == [
        ("Acme", 2023, 500)
    ]
