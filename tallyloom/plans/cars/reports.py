"""Dealer reports. Each requires only the columns it references, from either the flat export or the shop tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import rounded_mean, rounded_ratio
from tallyloom.sources.scratch import snapshot

FULL_DISCOUNT = 100


def null_consumption_share(cars: DataFrame) -> DataFrame:
    """Return the count and percentage of car models with null fuel consumption, which indicates an electric car."""
    counts = cars.selectExpr(
        "count(*) AS cars", "count_if(gasoline_consumption IS NULL) AS null_cars"
    )
    return counts.selectExpr(
        "*", f"{rounded_ratio('100 * null_cars', 'cars', 5)} AS null_pct"
    )


def brand_year_prices(orders: DataFrame) -> DataFrame:
    """Return the average selling price by brand and year."""
    grouped = orders.groupBy("brand", F.expr("year(sale_date) AS sale_year"))
    return grouped.agg(F.expr(f"{rounded_mean('price', 12)} AS price_avg"))


def month_prices(orders: DataFrame) -> DataFrame:
    """Return the average selling price by year and month."""
    grouped = orders.groupBy(
        F.expr("year(sale_date) AS sale_year"), F.expr("month(sale_date) AS sale_month")
    )
    return grouped.agg(F.expr(f"{rounded_mean('price', 12)} AS price_avg"))


def purchase_lists(orders: DataFrame) -> DataFrame:
    """Return a sorted, comma-separated list of purchased cars per customer name.

    Orders are pre-aggregated by model, so ``collect_list`` holds one entry per model even for fleet customers.
    """
    model_counts = orders.groupBy(
        "person_name", F.expr("concat(brand, ' ', model) AS car")
    ).count()
    sorted_models = "sort_array(collect_list(struct(car, count)))"
    repeated_models = f"transform({sorted_models}, c -> c.car || repeat(', ' || c.car, int(c.count - 1)))"
    return model_counts.groupBy("person_name").agg(
        F.expr(f"array_join({repeated_models}, ', ') AS cars")
    )


def country_price_ranges(orders: DataFrame) -> DataFrame:
    """Return the maximum and minimum pre-discount price for each brand country.

    Orders with a 100% discount have no derivable list price and are excluded; see :func:`orders_without_list_price`.
    """
    priced = orders.filter(f"country IS NOT NULL AND discount < {FULL_DISCOUNT}")
    # For a given discount, the list price increases with the price paid, so only the min and max need converting.
    bounds = priced.groupBy("country", "discount").agg(
        F.expr("max(price) AS high"), F.expr("min(price) AS low")
    )
    return bounds.groupBy("country").agg(
        F.expr(
            f"max({rounded_ratio('high * 100', '100 - discount', 14)}) AS price_max"
        ),
        F.expr(f"min({rounded_ratio('low * 100', '100 - discount', 14)}) AS price_min"),
    )


def orders_without_list_price(orders: DataFrame) -> DataFrame:
    """Return the orders of customers with a 100% discount."""
    return orders.filter(f"discount = {FULL_DISCOUNT}")


def names_with_phone_prefix(customers: DataFrame, prefix: str = "+1") -> DataFrame:
    """Count the distinct names of customers whose phone number starts with ``prefix``."""
    return customers.filter(F.col("phone").startswith(prefix)).selectExpr(
        "count(DISTINCT person_name) AS customers"
    )


def estimate_price_quantiles(
    orders: DataFrame, prices: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Return each brand's ``order_count`` and approximate price quantiles, with a relative rank error of at most 0.001.

    The mergeable sketch uses doubles, which cannot preserve twelve decimal places. Each estimate is therefore mapped
    back to an exact price in ``prices``, which must have the same brands and prices as ``orders`` (duplicates allowed).
    """
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    estimates = orders.groupBy("brand").agg(
        F.expr("count(*) AS order_count"),
        F.expr(
            f"percentile_approx(double(price), array({fractions}), 1000) AS estimate"
        ),
    )
    joined = prices.selectExpr("brand", "price", "double(price) AS rough").join(
        snapshot(estimates, "quantiles"), "brand"
    )
    return joined.groupBy("brand", "order_count").agg(
        *(
            F.expr(f"min(IF(rough = estimate[{i}], price, NULL)) AS p{pct}")
            for i, pct in enumerate(percentiles)
        )
    )
