"""Reports on dishes, prices and sales. Order lines are aggregated per dish before joining."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import age_in_years, timestamp_literal
from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.filters import equals_or_not_null
from tallyloom.operators.joins import join_aggregate, join_as_of
from tallyloom.operators.ranking import filter_above_mean

# Maps each dish flag to its row label in the category report.
CATEGORY_LABELS = {
    "fish": "average price with fish",
    "meat": "average price with meat",
    "spicy": "average price of spicy food",
}

# Age bands are labelled by their exclusive upper bound; the last band is a catch-all.
AGE_BANDS = (20, 30, 40)
LAST_AGE_BAND = 100

_TASTES = ("spicy", "fish", "meat")


def explode_price_versions(dishes: DataFrame) -> DataFrame:
    """Return one row per dish and price version."""
    return dishes.selectExpr("*", "inline(prices)").drop("prices")


def get_current_prices(dishes: DataFrame) -> DataFrame:
    """Return the price versions with no end date."""
    return explode_price_versions(dishes).filter("date_end IS NULL")


def get_mean_prices_as_of(
    dishes: DataFrame, as_of: date, rest_id_substring: str = ""
) -> DataFrame:
    """Return the mean price in effect on ``as_of`` for each restaurant whose ID contains ``rest_id_substring``."""
    versions = explode_price_versions(
        dishes.filter(F.col("rest_id").contains(rest_id_substring))
    )
    effective_prices = versions.filter(
        f"date(date_begin) <= DATE '{as_of}' AND (date(date_end) >= DATE '{as_of}') IS NOT FALSE"
    )
    return effective_prices.groupBy("rest_id").agg(
        F.expr(f"{_mean_price_sql('true')} AS avg_price")
    )


def get_expensive_share(dishes: DataFrame, threshold: int = 1000) -> DataFrame:
    """Return the count and share of current prices above ``threshold``."""
    counts = get_current_prices(dishes).selectExpr(
        "count(*) AS current_prices",
        f"count_if(price > {threshold:d}) AS expensive_prices",
    )
    return counts.selectExpr(
        "*", "try_divide(expensive_prices, current_prices) AS share"
    )


def get_category_prices(dishes: DataFrame) -> DataFrame:
    """Compute the mean current price of fish, meat and spicy dishes in one scan. Categories may overlap."""
    mean_prices = get_current_prices(dishes).selectExpr(
        *(
            f"{_mean_price_sql(f'{flag} = 1')} AS `{label}`"
            for flag, label in CATEGORY_LABELS.items()
        )
    )
    return mean_prices.unpivot([], None, "category", "avg_price")


def filter_by_name_prefix(dishes: DataFrame, prefix: str) -> DataFrame:
    """Return the dishes whose name starts with ``prefix``."""
    return dishes.filter(F.col("dish_name").startswith(prefix)).select(
        "object_id", "dish_name"
    )


def get_partners(
    dishes: DataFrame, partner_type: str, city_name: str | None = None
) -> DataFrame:
    """Return the distinct partners of the given type per city, optionally filtered to one city."""
    partner_dishes = dishes.filter(F.col("partner_type") == partner_type).filter(
        "rest_id IS NOT NULL"
    )
    city_dishes = partner_dishes.filter(equals_or_not_null("city_name", city_name))
    return city_dishes.selectExpr(
        "city_name", "rest_id AS partner_id", "chain_name AS partner_name"
    ).distinct()


def get_best_sellers(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Return the quantity sold per dish name for items with above-average sales volume."""
    order_lines = orders.selectExpr("inline(order_items)")
    totals = order_lines.groupBy("item").agg(F.expr("sum(quantity) AS sold"))
    best_sellers = join_aggregate(
        filter_above_mean(totals, "sold"),
        dishes.selectExpr("object_id AS item", "dish_name"),
        ["item"],
    )
    return best_sellers.groupBy("dish_name").agg(F.expr("sum(sold) AS orders_quantity"))


def taste_by_age(
    orders: DataFrame, dishes: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Return the percentage split of spicy, fish and meat order lines per age band, for orders before ``as_of``."""
    when_clauses = " ".join(
        f"WHEN age < {upper_bound} THEN {upper_bound}" for upper_bound in AGE_BANDS
    )
    age_band = F.expr(f"CASE {when_clauses} ELSE {LAST_AGE_BAND} END AS age_band")
    user_age_bands = (
        users.withColumn("age", age_in_years("birth_date", as_of))
        .groupBy("user_id", age_band)
        .count()
    )
    line_counts = (
        orders.filter(F.col("order_dt") < timestamp_literal(as_of))
        .selectExpr("user_id", "order_items.item AS items")
        .join(user_age_bands, "user_id")
        .selectExpr("age_band", "count", "explode(items) AS object_id")
        .groupBy("age_band", "object_id")
        .agg(F.expr("sum(count) AS lines"))
    )
    taste_totals = (
        line_counts.join(dishes, "object_id")
        .groupBy("age_band")
        .agg(*(F.expr(f"sum(lines * {taste}) AS {taste}") for taste in _TASTES))
    )
    return taste_totals.selectExpr(
        "age_band",
        *(
            f"{rounded_ratio(f'100 * {taste}', ' + '.join(_TASTES), 5)} AS {taste}"
            for taste in _TASTES
        ),
    )


def build_price_periods(dishes: DataFrame) -> DataFrame:
    """Build non-overlapping price validity periods for each dish.

    Overlapping versions are resolved by latest start, then highest price. The effective version can change only on
    the day a version starts or the day after one ends.
    """
    valid_versions = (
        "filter(prices, p -> p.price IS NOT NULL AND p.date_begin IS NOT NULL)"
    )
    version_struct = "struct(p.date_begin, p.price AS price, date(p.date_begin) AS first, date(p.date_end) + 1 AS past)"
    versions_by_priority = (
        f"sort_array(transform({valid_versions}, p -> {version_struct}), false)"
    )
    boundary_dates = "concat(versions.first, versions.past)"
    effective_version = "get(filter(versions, p -> p.first <= day AND (p.past IS NULL OR day < p.past)), 0)"
    period_struct = f"struct(day AS valid_from, get(days, i + 1) - 1 AS valid_to, {effective_version}.price AS price)"
    return (
        dishes.selectExpr("object_id AS item", f"{versions_by_priority} AS versions")
        .selectExpr(
            "*", f"sort_array(array_distinct(array_compact({boundary_dates}))) AS days"
        )
        .selectExpr("item", f"inline(transform(days, (day, i) -> {period_struct}))")
        .filter("price IS NOT NULL")
    )


def get_orders_at_list_price(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Compute each order's cost at list prices as of the order date, and its difference from the recorded cost."""
    order_lines = orders.selectExpr(
        "order_id",
        "total_cost",
        "date(order_dt) AS day",
        "posexplode_outer(order_items) AS (position, line)",
    ).selectExpr("order_id", "total_cost", "day", "position", "line.*")
    priced_lines = join_as_of(
        order_lines, build_price_periods(dishes), "item", "day", "left"
    )
    totals = priced_lines.groupBy("order_id", "total_cost").agg(
        F.expr("count(position) AS line_count"),
        F.expr("count(position) - count(quantity, price) AS unpriced_lines"),
        F.expr(
            "CAST(coalesce(sum(quantity * price), 0) AS decimal(22,2)) AS list_cost"
        ),
    )
    difference = "CAST(IF(unpriced_lines = 0, total_cost - list_cost, NULL) AS decimal(22,2)) AS difference"
    return totals.selectExpr(
        "order_id", "line_count", "unpriced_lines", "list_cost", difference
    )


def _mean_price_sql(condition: str) -> str:
    """Build SQL for the mean price. Dividing the exact sum once makes the result independent of row order."""
    return f"double(sum(price) FILTER (WHERE {condition})) / count(price) FILTER (WHERE {condition})"
