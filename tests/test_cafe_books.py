"""Tests for reports on the cafe warehouse tables."""

import shutil

import pytest

from tallyloom.plans.cafes import book_queries, queries, run, sql
from tallyloom.sources.inputs import read_inputs
from tallyloom.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted_rows

REPORTS = [
    "top_by_check",
    "yearly_check_changes",
    "manager_turnover",
    "largest_menu_sections",
    "priciest_dishes",
    "district_extremes",
]


@pytest.fixture(scope="module")
def books_dir(spark, medium_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("cafes"))
    inputs = read_inputs(
        spark, medium_dir, "cafe_reports", "cafe_menus", "cafe_districts"
    )
    run.run_reporting(Warehouse(spark, warehouse_dir), *inputs)
    return warehouse_dir


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_reports_match_reference_sql(spark, medium_dir, books_dir, name):
    assert_matches_sql(
        getattr(book_queries, name)(spark, books_dir),
        getattr(sql, name.upper()),
        medium_dir,
    )


def test_cafe_type_filter_returns_subset_of_full_report(spark, medium_dir, books_dir):
    top_bars_df = book_queries.top_by_check(spark, books_dir).filter(
        "cafe_type = 'bar' AND place <= 2"
    )
    assert (
        collect_sorted_rows(
            book_queries.top_by_check(spark, books_dir, "bar", places=2)
        )
        == collect_sorted_rows(top_bars_df)
        != []
    )
    (pair,) = queries.closest_pair(spark, medium_dir).collect()
    assert book_queries.closest_pair(spark, books_dir, pair.cafe_type).collect() == [
        pair
    ]


def test_refresh_updates_all_materialized_reports_in_one_commit(
    spark, books_dir, output_dir, warehouse
):
    shutil.copytree(books_dir, output_dir)
    with warehouse.change() as txn:
        txn.replace("restaurants", txn.read("restaurants").filter("cafe_type = 'bar'"))
    assert (
        warehouse.read("yearly_check_changes").select("cafe_type").distinct().count()
        == 4
    )
    assert (
        dict(book_queries.refresh_reports(spark, output_dir).collect())[
            "reports.closest_pair"
        ]
        == 1
    )
    for name in ("yearly_check_changes", "reports.closest_pair"):
        assert set(collect_sorted_rows(warehouse.read(name), "cafe_type")) == {("bar",)}
    assert warehouse.current().number == txn.number + 1
