"""Delivery jobs that run on a directory of input tables. Without ``output_dir``, they write to a temporary warehouse.

Reports take the current date as a parameter instead of reading the system clock, so past reports are reproducible.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.delivery import (
    books,
    dish_reports,
    estimates,
    migration,
    order_reports,
    orders,
    payments,
    profiling,
    status_log,
    users,
    visitors,
)
from tallyloom.plans.delivery.tables import STATUSES, TASTE_REPORT, USERS
from tallyloom.sources.deliveries import claim_new_files, claim_new_rows
from tallyloom.sources.inputs import read_input, read_inputs
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.warehouse import open_warehouse

REPORT_DAY = date(2024, 12, 15)
LOG_DAY = date(2024, 1, 15)
BAKERY = "Пекарня"
WATCHED_SURNAMES = ("БРИЛЖЕНОВА", "ДРУШАРОВА", "КЛЕНФИЛОВА", "ЖАРДРИНОВА", "ФЕНБРУЗОВА")


def migrate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2024, 12, 15),
    log_year: int = 2024,
) -> DataFrame:
    """Migrate orders, users, payments, the status log and the taste report together, and return a per-order summary."""
    warehouse = open_warehouse(spark, output_dir)
    migration.migrate(warehouse, data_dir, run_time, log_year)
    return migration.summarize_migrated_orders(warehouse.current(), log_year)


def store_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Load new orders and statuses into the warehouse, clustered by order, and return the state of every order."""
    with open_warehouse(spark, output_dir).change() as txn:
        statuses = claim_new_rows(txn, data_dir, "order_statuses", "statuses")
        books.write_orders(
            txn, read_input(spark, data_dir, "food_orders"), statuses, buckets
        )
    return books.OrderBooks.of(txn).order_states()


def take_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Ingest a batch of payments, replacing missing or conflicting ids, and return all ingested payments."""
    warehouse = open_warehouse(spark, output_dir)
    books.ingest_payment_batch(warehouse, data_dir, run_time)
    return payments.read_ingested_payments(warehouse.current())


def retype_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Migrate the users to a typed schema, and return them with the names of any columns that failed to cast."""
    with open_warehouse(spark, output_dir).change() as txn:
        return users.migrate_users(
            txn, read_input(spark, data_dir, "food_users"), strict
        )


def renumber_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign consecutive keys to all orders, propagate them to the status rows, and return the old and new keys.

    The inputs keep their old keys, so their payments can no longer be booked into the same ``output_dir``.
    """
    with open_warehouse(spark, output_dir).change() as txn:
        orders.renumber_orders(txn, *_read_orders_and_statuses(spark, data_dir))
    return orders.summarize_renumbered_orders(txn)


def add_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new orders with the next keys in the sequence, and return all stored orders with the new ones flagged."""
    warehouse = open_warehouse(spark, output_dir)
    previous_version = warehouse.current()
    with warehouse.change() as txn:
        orders.append_orders(txn, read_input(spark, data_dir, "food_orders"))
    return orders.flag_appended_orders(previous_version, txn)


def add_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    booked_at: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Book all pending payments and return the newly booked rows."""
    orders_df = read_input(spark, data_dir, "food_orders")
    with open_warehouse(spark, output_dir).change() as txn:
        txn.adopt(
            STATUSES, *claim_new_files(txn, data_dir, "order_statuses", "statuses")
        )
        books.insert_new_orders(txn, orders_df)
        booked = payments.settle_payments(txn, orders_df, booked_at)
    return payments.with_paid_status_count(booked, txn.read(STATUSES.name))


def partition_status_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Write the status log partitioned by quarter of ``year``, and return a summary of each partition."""
    log = status_log.build_quarterly_log(year)
    with open_warehouse(spark, output_dir).change() as txn:
        log.rebuild(
            txn, status_log.with_log_date(read_input(spark, data_dir, "order_statuses"))
        )
    return status_log.summarize_partitions(log.read_all(txn))


def taste_by_age(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = REPORT_DAY,
    rebuild: bool = False,
) -> DataFrame:
    """Return the materialized report of tastes by age band, building it if it is missing or ``rebuild`` is set."""
    warehouse = open_warehouse(spark, output_dir)
    if rebuild or TASTE_REPORT not in warehouse.current().tables:
        orders_df, dishes_df = read_inputs(spark, data_dir, "food_orders", "dishes")
        report_df = dish_reports.taste_by_age(
            orders_df, dishes_df, _read_users(spark, data_dir), today
        )
        with warehouse.change() as txn:
            txn.replace(TASTE_REPORT, report_df, [USERS.name])
    return warehouse.read(TASTE_REPORT)


def visitor_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, visitor: int = 1
) -> DataFrame:
    """Look up one visitor in a copy of the log clustered by visitor, writing the copy if it is missing."""
    lookup = visitors.get_visitor_lookup(
        output_dir or new_scratch_path(spark, "visitor-copy")
    )
    if not lookup.is_written(spark):
        lookup.write(read_input(spark, data_dir, "events"))
    return lookup.find(spark, visitor).select("user_id", "event_type", "ts")


def latest_status(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return one row per order with its latest status."""
    return order_reports.latest_status(
        *_read_orders_and_statuses(spark, data_dir), user_id
    )


def statuses_at_latest_time(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return each order with all statuses tied at its latest status timestamp."""
    return order_reports.statuses_at_latest_time(
        *_read_orders_and_statuses(spark, data_dir), user_id
    )


def unpaid_orders(
    spark: SparkSession, data_dir: str, city_id: int | None = None
) -> DataFrame:
    """Count the orders in each city that have a status but were never paid."""
    return order_reports.unpaid_by_city(
        *_read_orders_and_statuses(spark, data_dir), city_id
    ).drop("status_rows")


def unpaid_status_rows(
    spark: SparkSession, data_dir: str, city_id: int | None = None
) -> DataFrame:
    """Count the status rows of never-paid orders in each city."""
    return order_reports.unpaid_by_city(
        *_read_orders_and_statuses(spark, data_dir), city_id
    ).drop("unpaid_orders")


def payment_ranges(
    spark: SparkSession, data_dir: str, city_id: int | None = None
) -> DataFrame:
    """Return the maximum and minimum booked payment in each city."""
    return order_reports.payment_ranges(
        read_input(spark, data_dir, "food_orders"), city_id
    )


def daily_city_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by sales for each day."""
    return order_reports.rank_cities_by_day(read_input(spark, data_dir, "food_orders"))


def city_ranks(
    spark: SparkSession,
    data_dir: str,
    start: str = "01.01.2024",
    end: str = "01.01.2025",
) -> DataFrame:
    """Rank cities by sales in the half-open interval ``[start, end)``."""
    return order_reports.rank_cities(
        read_input(spark, data_dir, "food_orders"), start, end
    )


def order_counts(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Count orders per user."""
    return order_reports.count_orders_by_user(
        read_input(spark, data_dir, "food_orders"), user_id
    )


def order_time(spark: SparkSession, data_dir: str, order_id: int = 153) -> DataFrame:
    """Return the time the given order was placed."""
    return order_reports.get_order_time(
        read_input(spark, data_dir, "food_orders"), order_id
    )


def orders_after_midnight(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Return the orders placed after the start of ``today``."""
    return order_reports.get_orders_after_midnight(
        read_input(spark, data_dir, "food_orders"), today
    )


def mean_dish_prices(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY, rest_id_part: str = ""
) -> DataFrame:
    """Return the mean dish price as of ``today`` for each restaurant whose id contains ``rest_id_part``."""
    return dish_reports.get_mean_prices_as_of(
        read_input(spark, data_dir, "dishes"), today, rest_id_part
    )


def expensive_share(spark: SparkSession, data_dir: str, above: int = 1000) -> DataFrame:
    """Return the share of current dish prices above a threshold."""
    return dish_reports.get_expensive_share(
        read_input(spark, data_dir, "dishes"), above
    )


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean current price of fish, meat and spicy dishes."""
    return dish_reports.get_category_prices(read_input(spark, data_dir, "dishes"))


def dishes_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "salat"
) -> DataFrame:
    """Return the dishes whose name starts with ``prefix``."""
    return dish_reports.filter_by_name_prefix(
        read_input(spark, data_dir, "dishes"), prefix
    )


def city_partners(
    spark: SparkSession,
    data_dir: str,
    partner_type: str = BAKERY,
    city_name: str | None = None,
) -> DataFrame:
    """Return the partners of the given type in each city."""
    return dish_reports.get_partners(
        read_input(spark, data_dir, "dishes"), partner_type, city_name
    )


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold for dishes that sell more than the average item."""
    return dish_reports.get_best_sellers(
        *read_inputs(spark, data_dir, "food_orders", "dishes")
    )


def orders_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order using list prices as of its order date, and compare the result with its recorded cost."""
    return dish_reports.get_orders_at_list_price(
        *read_inputs(spark, data_dir, "food_orders", "dishes")
    )


def users_by_surname(
    spark: SparkSession, data_dir: str, surnames: Sequence[str] = WATCHED_SURNAMES
) -> DataFrame:
    """Return the users whose surname is in ``surnames``, numbered by descending id."""
    return users.filter_by_surname(_read_users(spark, data_dir), surnames)


def birthday_users(
    spark: SparkSession,
    data_dir: str,
    month: int = 12,
    day: int = 31,
    city_id: int | None = None,
) -> DataFrame:
    """Return the users whose birthday falls on the given month and day."""
    return users.filter_by_birthday(_read_users(spark, data_dir), month, day, city_id)


def users_born_near(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2000, 1, 1),
    city_id: int | None = None,
) -> DataFrame:
    """Return the users born within three days of the given date."""
    return users.filter_born_near(_read_users(spark, data_dir), day, city_id=city_id)


def birthdays_near(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 12, 30),
    days: int = 3,
    city_id: int | None = None,
) -> DataFrame:
    """Return the users whose birthday is within ``days`` of ``today``, ignoring the birth year."""
    return users.filter_birthdays_near(
        _read_users(spark, data_dir), today, days, city_id
    )


def visitor_timelines(
    spark: SparkSession, data_dir: str, visitor: int | None = None
) -> DataFrame:
    """Return each visitor's events, numbered chronologically."""
    return visitors.build_timelines(read_input(spark, data_dir, "events"), visitor)


def logs_on_day(spark: SparkSession, data_dir: str, today: date = LOG_DAY) -> DataFrame:
    """Return the visitor events dated ``today``."""
    return visitors.filter_on_day(read_input(spark, data_dir, "events"), today)


def logs_after_day(
    spark: SparkSession, data_dir: str, today: date = LOG_DAY
) -> DataFrame:
    """Return the visitor events dated after ``today``."""
    return visitors.filter_after_day(read_input(spark, data_dir, "events"), today)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who placed an order, per city and month."""
    return estimates.estimate_active_users(read_input(spark, data_dir, "food_orders"))


def unpaid_risks(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the non-payment risk of orders placed on or after ``cutoff``, training on earlier orders."""
    return estimates.predict_unpaid_risk(
        *_read_orders_and_statuses(spark, data_dir), cutoff
    )


DAILY_WORKLOAD = (
    mean_dish_prices,
    statuses_at_latest_time,
    users_by_surname,
    dishes_by_prefix,
    payment_ranges,
    city_partners,
    visitor_timelines,
    logs_after_day,
    unpaid_status_rows,
    expensive_share,
    users_born_near,
    category_prices,
    daily_city_ranks,
    order_counts,
    best_sellers,
)


def profile_workload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and write the fifteen daily reports, and return the five with the highest total run time."""
    workload = {
        report.__name__: partial(report, spark, data_dir) for report in DAILY_WORKLOAD
    }
    return profiling.get_slowest_statements(
        profiling.run_workload(open_warehouse(spark, output_dir), workload)
    )


def _read_orders_and_statuses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "food_orders", "order_statuses")


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.cast_users(read_input(spark, data_dir, "food_users"))
