"""Check that every job expressible in SQL matches DuckDB and uses no Python workers or cross joins."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.plans.cafes import queries as cafes
from tallyloom.plans.cafes import sql as cafes_sql
from tallyloom.plans.cars import queries as cars
from tallyloom.plans.cars import sql as cars_sql
from tallyloom.plans.delivery import queries as delivery
from tallyloom.plans.delivery import sql as delivery_sql
from tallyloom.plans.integrity import queries as integrity
from tallyloom.plans.integrity import sql as integrity_sql
from tallyloom.plans.payroll import queries as payroll
from tallyloom.plans.payroll import sql as payroll_sql
from tallyloom.plans.rail import queries as rail
from tallyloom.plans.rail import sql as rail_sql
from tallyloom.plans.recipes import (
    changing,
    computing,
    grouping,
    joining,
    selecting,
    storing,
)
from tests.support import assert_matches_sql, get_physical_plan, recorded_plans

EXPECTED_RESULTS = {
    rail.build_database: rail_sql.SHIPMENT_OVERVIEW,
    rail.load_clients: rail_sql.CLIENT_ACCOUNTS,
    rail.retire_cars: rail_sql.RETIREMENTS,
    rail.merge_trains: rail_sql.FIRST_MERGED_TRAINS,
    rail.load_freight: rail_sql.ITINERARIES,
    rail.load_rolling_stock: rail_sql.TRAIN_MAKEUP,
    rail.backfill_shipment_links: rail_sql.SHIPMENT_CARRIERS,
    rail.close_railway: rail_sql.STOPS_AFTER_CLOSURE,
    rail.close_unused_railways: rail_sql.CLOSURE_OUTCOMES,
    rail.wind_down_railway: rail_sql.DECOMMISSION_OUTCOMES,
    cars.normalize: cars_sql.ORDER_DETAILS,
    cars.run_shop: cars_sql.SHOP_ROW_COUNTS,
    cars.update_shop: cars_sql.BRAND_YEAR_PRICES,
    cars.rule_violations: cars_sql.RULE_VIOLATIONS,
    cars.lookup_conflicts: cars_sql.LOOKUP_CONFLICTS,
    cars.null_consumption_share: cars_sql.NULL_CONSUMPTION_SHARE,
    cars.brand_year_prices: cars_sql.BRAND_YEAR_PRICES,
    cars.month_prices: cars_sql.MONTH_PRICES,
    cars.purchase_lists: cars_sql.PURCHASE_LISTS,
    cars.country_price_ranges: cars_sql.COUNTRY_PRICE_RANGES,
    cars.names_with_phone_prefix: cars_sql.NAMES_WITH_PHONE_PREFIX,
    cafes.normalize: cafes_sql.RESTAURANT_PROFILES,
    cafes.run_reporting: cafes_sql.CAFE_ROW_COUNTS,
    cafes.top_by_check: cafes_sql.TOP_BY_CHECK,
    cafes.yearly_check_changes: cafes_sql.YEARLY_CHECK_CHANGES,
    cafes.manager_turnover: cafes_sql.MANAGER_TURNOVER,
    cafes.manager_work_dates: cafes_sql.WORK_DATES,
    cafes.menu_items: cafes_sql.MENU_ITEMS,
    cafes.largest_menu_sections: cafes_sql.LARGEST_MENU_SECTIONS,
    cafes.priciest_dishes: cafes_sql.PRICIEST_DISHES,
    cafes.district_assignment: cafes_sql.DISTRICT_ASSIGNMENT,
    cafes.district_extremes: cafes_sql.DISTRICT_EXTREMES,
    cafes.district_summary: cafes_sql.DISTRICT_SUMMARY,
    payroll.update_rates: payroll_sql.UPDATED_RATES,
    payroll.index_rates: payroll_sql.INDEXED_RATES,
    payroll.projected_rates: payroll_sql.PROJECTED_RATES,
    payroll.opening_rates: payroll_sql.INITIAL_RATES,
    payroll.rate_history: payroll_sql.RATE_HISTORY,
    payroll.take_delivery: payroll_sql.ACCOUNTS_AFTER_ONE_DELIVERY,
    payroll.pay_period: payroll_sql.FIRST_PAYOUT,
    payroll.change_staff: payroll_sql.NEW_STAFF,
    payroll.notices_for_period: payroll_sql.NOTICES_FOR_PERIOD,
    payroll.log_work: payroll_sql.ENTRY_OUTCOMES,
    payroll.close_projects: payroll_sql.PROJECT_CLOSURES,
    payroll.best_workers: payroll_sql.BEST_WORKERS,
    payroll.monthly_salaries: payroll_sql.MONTHLY_SALARIES,
    payroll.salaries: payroll_sql.PERIOD_SALARIES,
    payroll.review_notices: payroll_sql.REVIEW_NOTICES,
    payroll.project_costs: payroll_sql.PROJECT_COSTS,
    payroll.close_month: payroll_sql.MONTH_END_PAY,
    delivery.migrate: delivery_sql.MIGRATED_ORDERS,
    delivery.store_orders: delivery_sql.ORDER_STATES,
    delivery.take_payments: delivery_sql.FIRST_BATCH_PAYMENTS,
    delivery.add_orders: delivery_sql.FIRST_APPENDED_ORDERS,
    delivery.retype_users: delivery_sql.RETYPED_USERS,
    delivery.renumber_orders: delivery_sql.RENUMBERED_ORDERS,
    delivery.add_payments: delivery_sql.BOOKED_PAYMENTS,
    delivery.partition_status_log: delivery_sql.PARTITION_SUMMARY,
    delivery.taste_by_age: delivery_sql.TASTE_BY_AGE,
    delivery.latest_status: delivery_sql.LATEST_STATUS,
    delivery.statuses_at_latest_time: delivery_sql.STATUSES_AT_LATEST_TIME,
    delivery.unpaid_orders: delivery_sql.UNPAID_ORDERS,
    delivery.unpaid_status_rows: delivery_sql.UNPAID_STATUS_ROWS,
    delivery.best_sellers: delivery_sql.BEST_SELLERS,
    delivery.payment_ranges: delivery_sql.PAYMENT_RANGES,
    delivery.daily_city_ranks: delivery_sql.DAILY_CITY_RANKS,
    delivery.city_ranks: delivery_sql.CITY_RANKS,
    delivery.order_counts: delivery_sql.ORDER_COUNTS,
    delivery.order_time: delivery_sql.ORDER_TIME,
    delivery.orders_after_midnight: delivery_sql.ORDERS_AFTER_MIDNIGHT,
    delivery.orders_at_list_price: delivery_sql.ORDERS_AT_LIST_PRICE,
    delivery.mean_dish_prices: delivery_sql.MEAN_DISH_PRICES,
    delivery.expensive_share: delivery_sql.EXPENSIVE_SHARE,
    delivery.category_prices: delivery_sql.CATEGORY_PRICES,
    delivery.dishes_by_prefix: delivery_sql.DISHES_BY_PREFIX,
    delivery.city_partners: delivery_sql.CITY_PARTNERS,
    delivery.users_by_surname: delivery_sql.USERS_BY_SURNAME,
    delivery.birthday_users: delivery_sql.BIRTHDAY_USERS,
    delivery.users_born_near: delivery_sql.USERS_BORN_NEAR,
    delivery.birthdays_near: delivery_sql.BIRTHDAYS_NEAR,
    delivery.visitor_timelines: delivery_sql.VISITOR_TIMELINES,
    delivery.visitor_lookup: delivery_sql.VISITOR_LOOKUP,
    delivery.logs_on_day: delivery_sql.LOGS_ON_DAY,
    delivery.logs_after_day: delivery_sql.LOGS_AFTER_DAY,
    integrity.duplicate_key_audit: integrity_sql.DUPLICATE_KEYS,
    integrity.foreign_key_audit: integrity_sql.MISSING_PARENTS,
    integrity.delete_debtors: integrity_sql.ROWS_AFTER_DELETING_DEBTORS,
}

RECIPES = {
    job: getattr(module, name.upper())
    for module in (changing, computing, grouping, joining, selecting, storing)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and job is not computing.cafe_moves
}

# Surrogate keys generated by each job, with the natural key columns they must map to one-to-one.
GENERATED_KEYS = {
    rail.load_rolling_stock: {
        "coupling_id": ["train_number", "car_number"],
        "train_id": ["train_number"],
        "car_id": ["car_number"],
    },
    rail.merge_trains: {"train_id": ["train_number"]},
    cars.normalize: {
        "order_id": [
            "person_name",
            "phone",
            "brand",
            "model",
            "color",
            "sale_date",
            "price",
        ],
        "customer_id": ["person_name", "phone"],
        "car_id": ["brand", "model"],
    },
    cafes.normalize: {
        "restaurant_uuid": ["cafe_name", "cafe_type", "longitude", "latitude"]
    },
    delivery.add_payments: {"payment_id": ["order_id", "payment_no"]},
}

FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "Python")


@pytest.fixture(scope="module", params=["medium_dir", "rough_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected job on one dataset. Jobs run concurrently as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with recorded_plans(spark) as plans:
        yield {
            job: pool.submit(compare, spark, data_dir, job)
            for job in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)
    # Writes execute before a job returns, so check their plans as well as the plan of the returned DataFrame.
    assert plans and not [
        plan
        for plan in plans
        if any(operator in plan for operator in FORBIDDEN_PLAN_OPERATORS)
    ]


@pytest.mark.parametrize(
    "job",
    EXPECTED_RESULTS | RECIPES,
    ids=lambda job: f"{job.__module__.split('.')[2]}.{job.__name__}",
)
def test_result_matches_sql(comparisons, job):
    comparisons[job].result()


def compare(spark, data_dir, job):
    result_df = job(spark, data_dir)
    surrogate_keys = GENERATED_KEYS.get(job, {})
    assert_matches_sql(
        result_df.drop(*surrogate_keys), (EXPECTED_RESULTS | RECIPES)[job], data_dir
    )
    plan = get_physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    rows = result_df.collect() if surrogate_keys else []
    for surrogate_key, natural_key_columns in surrogate_keys.items():
        pairs = {
            (row[surrogate_key], tuple(row[name] for name in natural_key_columns))
            for row in rows
        }
        assert (
            len(pairs)
            == len({value for value, _ in pairs})
            == len({natural_key for _, natural_key in pairs})
        )
        assert all(isinstance(value, str) or value > 0 for value, _ in pairs)
