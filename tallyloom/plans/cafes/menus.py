"""Menu reports. A menu is a nested JSON object of the form ``{section: {dish: price}}``.

All functions expect one menu per ``cafe_name`` and parse it once, regardless of how many restaurants share the name.
Malformed JSON menus and sections that are not objects are treated as empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.json_values import (
    get_member,
    as_number,
    object_entries,
    to_tagged_value,
)
from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.ranking import filter_max_rows
from tallyloom.plans.cafes.entities import RESTAURANT_KEY
from tallyloom.sources.scratch import snapshot

PIZZA_SECTION = "Пицца"


def explode_menu_items(menus_df: DataFrame) -> DataFrame:
    """Explode menus into one row per cafe, section and dish. The price is null unless it is a JSON number."""
    sections_df = menus_df.selectExpr(
        "cafe_name",
        f"inline({object_entries(to_tagged_value('menu'))}) AS (section, dishes)",
    )
    dishes_df = sections_df.selectExpr(
        "cafe_name", "section", f"inline({object_entries('dishes')}) AS (dish, price)"
    )
    return dishes_df.withColumn("price", F.expr(as_number("price", "decimal(12,2)")))


def find_largest_sections(
    restaurants_df: DataFrame, menus_df: DataFrame, section: str = PIZZA_SECTION
) -> DataFrame:
    """Return all cafe names tied for the most dishes in ``section``, summed across restaurants with the same name."""
    dish_counts_df = menus_df.selectExpr(
        "cafe_name", f"array_size({_section_dishes_sql(section)}) AS dishes"
    )
    joined_df = join_aggregate(restaurants_df, dish_counts_df, ["cafe_name"])
    totals_df = joined_df.groupBy("cafe_name").agg(F.expr("sum(dishes) AS pizzas"))
    return filter_max_rows(
        snapshot(totals_df.filter("pizzas > 0"), "section-sizes"), "pizzas"
    )


def priciest_dishes(
    restaurants_df: DataFrame, menus_df: DataFrame, section: str = PIZZA_SECTION
) -> DataFrame:
    """Return each restaurant's most expensive dish in ``section``, breaking ties by dish name ascending."""
    dishes_df = menus_df.selectExpr(
        "cafe_name", f"inline({_section_dishes_sql(section)}) AS (dish, price)"
    )
    priced_df = dishes_df.withColumn(
        "amount", F.expr(as_number("price", "double"))
    ).filter("amount IS NOT NULL")
    # Sort by double to handle any magnitude, then by decimal to distinguish values beyond double precision.
    sort_key = f"struct(-amount, -{as_number('price', 'decimal(38,28)')}, dish, price)"
    top_dishes_df = priced_df.groupBy("cafe_name").agg(
        F.expr(f"min({sort_key}) AS dearest")
    )
    return join_aggregate(restaurants_df, top_dishes_df, ["cafe_name"]).selectExpr(
        *RESTAURANT_KEY,
        "dearest.dish",
        f"{as_number('dearest.price', 'decimal(12,2)')} AS price",
    )


def _section_dishes_sql(section: str) -> str:
    return object_entries(get_member(to_tagged_value("menu"), section))
