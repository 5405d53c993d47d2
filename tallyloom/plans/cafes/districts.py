"""Restaurant reports by district. A restaurant on a district's boundary is treated as outside that district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.containment import join_within
from tallyloom.operators.joins import join_aggregate
from tallyloom.plans.cafes.entities import RESTAURANT_KEY


def assign_districts(
    restaurants_df: DataFrame, districts_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each restaurant to every district containing it. By default, unmatched rows get a null ``district_name``."""
    return join_within(
        restaurants_df.select(*RESTAURANT_KEY),
        _filter_named_districts(districts_df),
        "district_geom",
        how,
    )


def district_extremes(restaurants_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Return the district names with the most and the fewest restaurants, excluding districts with none.

    Counts are summed across rows of ``districts_df`` that share a name.
    """
    deduped_df = (
        _filter_named_districts(districts_df)
        .groupBy("district_name", "district_geom")
        .agg(F.expr("count(*) AS copies"))
    )
    hashed_df = deduped_df.withColumn(
        "shape", F.expr("sha2(to_json(district_geom), 256)")
    )
    matched_df = join_within(
        restaurants_df.select(*RESTAURANT_KEY), hashed_df, "district_geom"
    )
    counts_df = matched_df.groupBy("district_name").agg(
        F.expr("sum(copies) AS restaurants")
    )
    extremes_df = counts_df.selectExpr(
        "min_by(struct(district_name, restaurants), struct(-restaurants, district_name)) AS most",
        "min_by(struct(district_name, restaurants), struct(restaurants, district_name)) AS fewest",
    )
    return extremes_df.selectExpr(
        "inline(array_distinct(array_compact(array(most, fewest))))"
    )


def summarize_districts(
    restaurants_df: DataFrame, sales_df: DataFrame, districts_df: DataFrame, year: int
) -> DataFrame:
    """Return the restaurant count and the mean of all daily checks in ``year``, by district and cafe type."""
    year_sales_df = sales_df.filter(
        f"sale_date BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
    )
    totals_df = year_sales_df.groupBy("cafe_name").agg(
        F.expr("sum(avg_check) AS total"), F.expr("count(avg_check) AS days")
    )
    joined_df = join_aggregate(
        assign_districts(restaurants_df, districts_df, "inner"),
        totals_df,
        ["cafe_name"],
        "left",
    )
    return joined_df.groupBy("district_name", "cafe_type").agg(
        F.expr("count(*) AS restaurants"),
        F.expr(f"{rounded_ratio('sum(total)', 'sum(days)', 8)} AS avg_check"),
    )


def _filter_named_districts(districts_df: DataFrame) -> DataFrame:
    return districts_df.filter("district_name IS NOT NULL").select(
        "district_name", "district_geom"
    )
