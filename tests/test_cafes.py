"""Tests for cafe loads and reports. All names and phone numbers are fictitious."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyloom.operators.joins import PARTNERS_PER_SHARE
from tallyloom.plans.cafes import forecast, queries, summaries
from tallyloom.sources.catalog import read_live_view
from tallyloom.sources.inputs import read_input
from tests.support import collect_sorted_rows

CUTOFF = date(2024, 1, 1)


def report(name, day, avg_check, **overrides):
    defaults = {
        "cafe_type": "bar",
        "longitude": 1.0,
        "latitude": 2.0,
        "manager": "Kim",
        "manager_phone": "1",
    }
    return {
        "cafe_name": name,
        "report_date": day,
        "avg_check": None if avg_check is None else Decimal(avg_check),
        **defaults,
        **overrides,
    }


def add_empty_menus(inputs, *names):
    inputs.add("cafe_menus", [{"cafe_name": name, "menu": "{}"} for name in names])


def test_invalid_rows_are_quarantined_but_their_valid_fields_are_loaded(
    spark, inputs, warehouse, output_dir
):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    inputs.add(
        "cafe_reports",
        [
            report("A", first_day, 5),
            report("A", first_day, 7),
            report("A", second_day, 3, latitude=999.0),
            report("B", first_day, -1, manager_phone="2"),
        ],
    )
    inputs.add(
        "cafe_menus", [{"cafe_name": "A", "menu": text} for text in ("[]", "{}", None)]
    )
    profiles_df = queries.normalize(spark, inputs.path, output_dir)
    assert collect_sorted_rows(
        profiles_df, "menu", "managers", "sale_days", "check_total"
    ) == [("{}", 2, 2, 10)]
    assert collect_sorted_rows(warehouse.read("rejected_reports"), "reason") == [
        ("bad_location",),
        ("negative_check",),
    ]
    assert collect_sorted_rows(warehouse.read("rejected_menus")) == [
        ("A", None, "missing_value"),
        ("A", "[]", "superseded"),
    ]
    assert collect_sorted_rows(
        warehouse.read("repeated_days"), "cafe_name", "row_count"
    ) == [("A", 2)]
    assert (
        collect_sorted_rows(warehouse.read("links"), "shift_start_at", "shift_end_at")
        == [(None, None)] * 2
    )
    queries.manager_work_dates(spark, inputs.path, output_dir)
    assert (
        collect_sorted_rows(warehouse.read("links"), "shift_start_at", "shift_end_at")
        == [(first_day, second_day)] * 2
    )


def test_pipeline_reports_match_standalone_queries(
    spark, medium_dir, warehouse, output_dir, stop_before_publishing
):
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.run_reporting(spark, medium_dir, output_dir)
    assert not warehouse.current().tables
    assert (
        len(
            {
                tuple(
                    collect_sorted_rows(
                        queries.run_reporting(spark, medium_dir, output_dir)
                    )
                )
                for _ in range(2)
            }
        )
        == 1
    )
    queries_by_table = {
        "cafe.top_by_check": queries.top_by_check,
        "cafe.yearly_check_changes": queries.yearly_check_changes,
        "cafe_reports.manager_turnover": queries.manager_turnover,
        "cafe_reports.most_pizzas": queries.largest_menu_sections,
        "cafe_reports.priciest_pizzas": queries.priciest_dishes,
        "cafe_reports.closest_pair": queries.closest_pair,
        "cafe_reports.district_extremes": queries.district_extremes,
    }
    for name, query in queries_by_table.items():
        assert collect_sorted_rows(spark.table(name)) == collect_sorted_rows(
            query(spark, medium_dir)
        )


def test_every_location_of_large_chain_is_joined_to_sales_and_managers(spark, inputs):
    locations = range(PARTNERS_PER_SHARE + 20)
    add_empty_menus(inputs, "A")
    inputs.add(
        "cafe_reports",
        [
            report("A", date(2024, 1, 1 + n % 3), 1, longitude=n, manager_phone=str(n))
            for n in locations
        ],
    )
    profiles = collect_sorted_rows(
        queries.normalize(spark, inputs.path), "longitude", "managers", "sale_days"
    )
    assert profiles == [(n, len(locations), 3) for n in locations]


def test_top_by_check_view_reads_new_files_and_ranks_null_average_first(spark, inputs):
    add_empty_menus(inputs, "A", "B")
    inputs.add("cafe_reports", [report("A", CUTOFF, 5)])
    assert collect_sorted_rows(
        queries.top_by_check(spark, inputs.path, "top"), "place", "cafe_name"
    ) == [(1, "A")]
    inputs.add("cafe_reports", [report("B", CUTOFF, None)])
    assert collect_sorted_rows(
        read_live_view(spark, "top"), "Место", "Название заведения"
    ) == [(1, "B"), (2, "A")]


def test_yearly_change_skips_excluded_year_and_is_null_for_zero_baseline(spark, inputs):
    add_empty_menus(inputs, "A")
    inputs.add(
        "cafe_reports",
        [
            report("A", date(year, 6, 1), check)
            for year, check in {2021: 0, 2022: 100, 2023: 500, 2024: 110}.items()
        ],
    )
    changes = collect_sorted_rows(
        queries.yearly_check_changes(spark, inputs.path),
        "sale_year",
        "prev_avg_check",
        "change_pct",
    )
    assert changes == [(2021, None, None), (2022, 0, None), (2024, 100, 10)]


def test_menu_parsing_keeps_last_duplicate_key_and_only_numeric_prices(spark, inputs):
    # Synthetic menus: the first has duplicate keys and a quoted price, the second is deliberately truncated.
    menus = {
        "A": '{"Пицца": {"old": 999}, "\\u041fицца": {"b": 100, "a": 90, "c": "500", "d": 200, "d": 1.005},'
        ' "x": "{\\"y\\": 1}"}',
        "B": '{"Пицца": {"a": 1}, "Супы": {',
    }
    inputs.add(
        "cafe_menus",
        [{"cafe_name": name, "menu": menu} for name, menu in menus.items()],
    )
    inputs.add(
        "cafe_reports",
        [
            report("A", CUTOFF, 1),
            report("A", CUTOFF, 1, latitude=3.0),
            report("B", CUTOFF, 1),
        ],
    )
    expected_items = [("a", 90), ("b", 100), ("c", None), ("d", Decimal("1.01"))]
    assert (
        collect_sorted_rows(queries.menu_items(spark, inputs.path), "dish", "price")
        == expected_items
    )
    assert (
        collect_sorted_rows(
            queries.priciest_dishes(spark, inputs.path), "dish", "price"
        )
        == [("b", 100)] * 2
    )
    assert collect_sorted_rows(queries.largest_menu_sections(spark, inputs.path)) == [
        ("A", 8)
    ]


def test_materialized_summary_is_stale_until_rebuilt(spark, inputs, warehouse):
    inputs.add(
        "cafe_reports",
        [report("A", CUTOFF, 1), report("A", CUTOFF, 2), report("B", CUTOFF, 3)],
    )
    reports_df = read_input(spark, inputs.path, "cafe_reports")
    summaries.append_reports(warehouse, reports_df.filter("avg_check = 1"))
    summaries.rebuild_materialized_summary(warehouse)
    summaries.append_reports(warehouse, reports_df.filter("avg_check > 1"))
    assert collect_sorted_rows(summaries.refresh_summary(warehouse)) == [
        ("A", 2024, 2, 1.5, 1, 1, 1.5),
        ("B", 2024, 1, 3, None, None, 3),
    ]


def test_manager_networks_match_reference_connected_components(spark, data_dir):
    networks, cafes_by_manager = {}, defaultdict(set)
    reports_df = read_input(spark, data_dir, "cafe_reports")
    for name, manager, phone in collect_sorted_rows(
        reports_df, "cafe_name", "manager", "manager_phone"
    ):
        if name is not None:
            networks[name] = {name}
            if manager is not None and phone is not None:
                cafes_by_manager[manager, phone].add(name)
    for names in cafes_by_manager.values():
        merged = set().union(*(networks[name] for name in names))
        networks.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (name, min(members), len(members)) for name, members in networks.items()
    )
    assert collect_sorted_rows(queries.manager_networks(spark, data_dir)) == expected


def test_forecast_beats_per_cafe_mean_baseline_on_holdout(spark, data_dir):
    observations_df = forecast.get_observations(
        read_input(spark, data_dir, "cafe_reports")
    )
    baseline_df = (
        observations_df.filter(F.col("report_date") < CUTOFF)
        .groupBy("cafe_name")
        .agg(F.avg("actual_check").alias("mean"))
    )
    scored_df = queries.check_forecast(spark, data_dir).join(
        baseline_df, "cafe_name", "left"
    )
    row_count, positive_count, forecast_mae, baseline_mae = scored_df.selectExpr(
        "count(*)",
        "count_if(forecast > 0)",
        "avg(abs(forecast - actual_check))",
        "double(avg(abs(mean - actual_check)))",
    ).first()
    assert (
        row_count
        == positive_count
        == observations_df.filter(F.col("report_date") >= CUTOFF)
        .join(baseline_df, "cafe_name")
        .count()
    )
    assert forecast_mae <= 0.85 * baseline_mae


def test_holdout_data_does_not_leak_into_forecasts(spark, small_dir):
    reports_df = read_input(spark, small_dir, "cafe_reports")
    altered_df = reports_df.withColumn(
        "avg_check",
        F.expr("IF(year(report_date) >= 2024 AND avg_check > 0, 1.00, avg_check)"),
    )
    original_forecasts, altered_forecasts = (
        collect_sorted_rows(forecast.forecast_checks(df, CUTOFF).drop("actual_check"))
        for df in (reports_df, altered_df)
    )
    assert original_forecasts == altered_forecasts


def test_links_for_skewed_manager_name_are_distributed_across_tasks(
    spark, inputs, warehouse, output_dir
):
    names = [f"Cafe {number}" for number in range(4 * PARTNERS_PER_SHARE)]
    inputs.add(
        "cafe_reports", [report(name, CUTOFF, 1, manager_phone=name) for name in names]
    )
    add_empty_menus(inputs, *names[:5])
    links_df = queries.manager_work_dates(spark, inputs.path, output_dir)
    rows_per_task = [
        row["count"]
        for row in links_df.groupBy(F.col("_metadata.file_name")).count().collect()
    ]
    assert sum(rows_per_task) == 5 * len(names) and max(rows_per_task) < 0.6 * sum(
        rows_per_task
    )
    assert warehouse.read("links").filter("shift_start_at IS NOT NULL").count() == sum(
        rows_per_task
    )


def test_menu_prices_are_parsed_without_precision_loss(spark, inputs):
    pizzas = (
        '{"a": 2.67499999999999999999, "b": 2.675, "c": 15E-1, "d": "3", "e 7,": -0}'
    )
    inputs.add("cafe_reports", [report("A", CUTOFF, 1)])
    inputs.add("cafe_menus", [{"cafe_name": "A", "menu": f'{{"Пицца": {pizzas}}}'}])
    prices = {
        row.dish: row.price and str(row.price)
        for row in queries.menu_items(spark, inputs.path).collect()
    }
    assert prices == {"a": "2.67", "b": "2.68", "c": "1.50", "d": None, "e 7,": 0}
    assert collect_sorted_rows(queries.priciest_dishes(spark, inputs.path), "dish") == [
        ("b",)
    ]


def test_menu_exceeding_json_parser_limit_raises(spark, inputs):
    inputs.add(
        "cafe_menus",
        [{"cafe_name": "A", "menu": f'{{"{"x" * 60_000}": {{"tea": 1}}}}'}],
    )
    with pytest.raises(SparkRuntimeException, match="a JSON key has"):
        queries.menu_items(spark, inputs.path).collect()
