"""Tests for car sales staging, loads and reports. All names and phone numbers are fictitious."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tallyloom.operators.checks import IntegrityError
from tallyloom.plans.cars import loads, queries, sales
from tallyloom.plans.cars.sql import CHECKED_SALES
from tallyloom.plans.cars.tables import SHOP_TABLES, STAGED_SALES
from tallyloom.sources.inputs import read_input
from tests.support import InputFolder, collect_sorted_rows, run_sql

CSV_HEADER = ",".join(STAGED_SALES.columns)
CSV_RECORD = '1,"Acme Z, red",null,10.000000000001,2024-01-31,Kim,"",0,null'


def make_sale(sale_id, **overrides):
    defaults = {
        "auto": "Acme Z, red",
        "price": Decimal(900),
        "sale_date": date(2023, 1, 1),
        "person_name": "Kim",
        "phone": "1",
    }
    return {"id": sale_id, **defaults, **overrides}


def test_auto_column_splits_on_first_space_and_comma(spark, inputs):
    auto_values = [
        "Acme Model Z, dark, red",
        "Лада Ё,xсерый",
        " ,",
        "Acme,Z red",
        "Acme Z",
        None,
        "Acme Z, " + "я" * 50,
        "Acme Z, " + "r" * 51,
    ]
    inputs.add(
        "car_sales_raw",
        [make_sale(sale_id, auto=value) for sale_id, value in enumerate(auto_values)],
    )
    valid_df = sales.get_valid_sales(read_input(spark, inputs.path, "car_sales_raw"))
    assert collect_sorted_rows(valid_df, "id", "brand", "model", "color") == [
        (0, "Acme", "Model Z", "dark, red"),
        (1, "Лада", "Ё", "серый"),
        (2, "", "", ""),
        (6, "Acme", "Z", "я" * 50),
    ]
    expected_violations = [
        (3, "auto_format"),
        (4, "auto_format"),
        (5, "auto_format"),
        (7, "too_long"),
    ]
    assert (
        collect_sorted_rows(queries.rule_violations(spark, inputs.path))
        == expected_violations
    )


# Synthetic records, each deliberately corrupted in one way.
@pytest.mark.parametrize(
    "second_record",
    [
        CSV_RECORD,
        CSV_RECORD.replace("1,", "null,", 1),
        "2" + CSV_RECORD + ",extra",
        "2" + CSV_RECORD.removesuffix(",null"),
        "2" + CSV_RECORD.replace("01-31", "02-31"),
        "2" + CSV_RECORD.replace("10.0", "10000000.0"),
        "2" + CSV_RECORD.replace(",0,", ",40000,"),
        "2" + CSV_RECORD.replace(",0,", ",,"),
        "2" + CSV_RECORD.replace("2024-01-31", "2024"),
    ],
    ids=[
        "repeated id",
        "null id",
        "extra field",
        "missing field",
        "no such day",
        "price too large",
        "discount too large",
        "empty number",
        "year for a date",
    ],
)
def test_one_invalid_record_fails_entire_csv_load(warehouse, tmp_path, second_record):
    (tmp_path / "sales.csv").write_text(
        f"{CSV_HEADER}\n{CSV_RECORD}\n{second_record}\n"
    )
    with pytest.raises((IntegrityError, Py4JJavaError, SparkRuntimeException)):
        loads.stage_csv(warehouse, str(tmp_path / "sales.csv"))
    assert not warehouse.current().tables


def test_pipeline_loads_csv_and_is_restartable(
    spark, tmp_path, warehouse, output_dir, stop_before_publishing
):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text(
        f"{CSV_HEADER}\n{CSV_RECORD}\n2{CSV_RECORD}\n3{CSV_RECORD.replace('Kim', 'null')}\n"
    )
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.run_shop(spark, str(tmp_path), output_dir, str(csv_path))
    assert not warehouse.current().tables
    expected_counts = {
        "staging": 3,
        "rejected": 1,
        "countries": 0,
        "brands": 1,
        "cars": 1,
        "customers": 1,
        "discounts": 1,
        "orders": 1,
    }
    for _ in range(2):
        assert (
            dict(
                queries.run_shop(
                    spark, str(tmp_path), output_dir, str(csv_path)
                ).collect()
            )
            == expected_counts
        )
    catalog_df = spark.sql(
        "SELECT price, phone FROM car_shop.orders JOIN car_shop.customers USING (customer_id)"
    )
    assert collect_sorted_rows(catalog_df) == [(Decimal("10.000000000001"), "")]


def test_materialized_reports_match_queries_on_raw_export(
    spark, medium_dir, warehouse, output_dir
):
    queries.run_shop(spark, medium_dir, output_dir)
    queries_by_report = {
        "null_consumption": queries.null_consumption_share,
        "brand_year_prices": queries.brand_year_prices,
        "month_prices": queries.month_prices,
        "purchase_lists": queries.purchase_lists,
        "country_price_ranges": queries.country_price_ranges,
        "phone_prefix_count": queries.names_with_phone_prefix,
    }
    for name, query in queries_by_report.items():
        assert collect_sorted_rows(
            warehouse.read(f"reports.{name}")
        ) == collect_sorted_rows(query(spark, medium_dir))


def test_append_sales_preserves_existing_rows_and_is_idempotent(
    spark, inputs, warehouse
):
    new_sales = [
        make_sale(1, discount=50, price=Decimal(5)),
        make_sale(2, phone="2", auto="Bolt Y, red", brand_origin="Utopia"),
        make_sale(3, price=None),
    ]
    inputs.add("car_sales_raw", [make_sale(9, discount=10), *new_sales])
    raw_df = read_input(spark, inputs.path, "car_sales_raw")
    snapshots = []
    for batch_df in (raw_df.filter("id = 9"), raw_df, raw_df):
        with warehouse.change() as txn:
            loads.append_sales(txn, batch_df)
        snapshots.append(
            {name: collect_sorted_rows(txn.read(name)) for name in txn.tables}
        )
    assert all(
        set(snapshots[0][table.name]) < set(snapshots[1][table.name])
        for table in SHOP_TABLES
    )
    assert snapshots[1] == snapshots[2]
    assert collect_sorted_rows(
        loads.read_customer_discounts(txn), "phone", "discount"
    ) == [("1", 10), ("2", 0)]


def test_second_batch_appends_only_new_sales(spark, inputs, tmp_path, output_dir):
    inputs.add("car_sales_raw", [make_sale(1)])
    second_batch = InputFolder(tmp_path / "later")
    second_batch.add(
        "car_sales_raw",
        [
            make_sale(1),
            make_sale(2, sale_date=date(2024, 1, 1)),
            make_sale(3, phone="2"),
        ],
    )

    def load_batch(batch):
        counts_df = queries.add_sales(spark, batch.path, output_dir)
        return collect_sorted_rows(
            counts_df, "phone", "first_orders", "added_orders", "customer_id"
        )

    ((*initial_row, existing_id),), (updated_row, (*new_row, new_id)) = load_batch(
        inputs
    ), load_batch(second_batch)
    assert (initial_row, updated_row, new_row) == (
        ["1", 0, 1],
        ("1", 1, 1, existing_id),
        ["2", 0, 1],
    ) and new_id > existing_id
    assert load_batch(second_batch) == [("1", 2, 0, existing_id), ("2", 1, 0, new_id)]


def test_full_discount_is_reported_without_division_by_zero(
    spark, inputs, warehouse, output_dir
):
    inputs.add(
        "car_sales_raw",
        [
            make_sale(1, discount=10, brand_origin="Utopia"),
            make_sale(2, discount=100, phone="2"),
        ],
    )
    assert collect_sorted_rows(
        queries.country_price_ranges(spark, inputs.path, output_dir)
    ) == [("Utopia", 1000, 1000)]
    assert collect_sorted_rows(
        warehouse.read("reports.orders_without_list_price"), "phone"
    ) == [("2",)]


def test_approximate_quantiles_are_observed_prices_within_rank_tolerance(
    spark, large_dir
):
    sorted_prices = run_sql(
        f"WITH {CHECKED_SALES} SELECT brand, list(price ORDER BY price) FROM car_orders GROUP BY 1",
        large_dir,
    )
    prices_by_brand = dict(zip(*sorted_prices.to_pydict().values()))
    estimates = queries.price_quantiles(spark, large_dir).collect()
    assert {row.brand: row.order_count for row in estimates} == {
        brand: len(prices) for brand, prices in prices_by_brand.items()
    }
    for brand, count, *quantiles in estimates:
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            lower_rank = bisect_left(prices_by_brand[brand], price)
            upper_rank = bisect_right(prices_by_brand[brand], price)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.002) * count + 1
                and upper_rank >= (probability - 0.002) * count - 1
            )
