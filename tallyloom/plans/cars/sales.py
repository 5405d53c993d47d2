"""Validation of the flat sales export, and extraction of its brand, car and customer dimensions.

Conflicting brand, car or customer attributes are resolved using the valid sale with the lowest id.
"""

from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import fits
from tallyloom.operators.checks import (
    filter_invalid_rows,
    filter_valid_rows,
    find_rule_violations,
)
from tallyloom.operators.ranking import earliest_per_key
from tallyloom.session import run_concurrently
from tallyloom.sources.scratch import snapshot

CUSTOMER_KEY = ["person_name", "phone"]
CAR_KEY = ["brand", "model"]
ORDER_KEY = [*CUSTOMER_KEY, *CAR_KEY, "color", "sale_date", "price"]

# Maximum lengths, in characters, of the string columns and of the fields parsed from "auto".
COLUMN_WIDTHS = {"phone": 30, "brand_origin": 100, "person_name": 200}
AUTO_FIELD_WIDTHS = {"brand": 100, "model": 100, "color": 50}

VALID_AUTO_FORMAT = (
    "(auto IS NOT NULL AND contains(auto, ' ') AND instr(auto, ' ') < instr(auto, ','))"
)

_COLUMNS_FIT, _PARTS_FIT = (
    " AND ".join(starmap(fits, widths.items()))
    for widths in (COLUMN_WIDTHS, AUTO_FIELD_WIDTHS)
)

SALE_RULES = {
    "auto_format": VALID_AUTO_FORMAT,
    "missing_value": "sale_date IS NOT NULL AND person_name IS NOT NULL AND phone IS NOT NULL AND price IS NOT NULL",
    "negative_price": "price >= 0",
    "discount_range": "discount >= 0 AND discount <= 100",
    # Skip parsing "auto" when the whole string is within the smallest field length limit.
    "too_long": f"{_COLUMNS_FIT} AND ({fits('auto', min(AUTO_FIELD_WIDTHS.values()))} OR NOT {VALID_AUTO_FORMAT} OR {_PARTS_FIT})",
}


def split_auto(sales: DataFrame) -> DataFrame:
    """Parse ``auto`` values like "Acme Model Z, dark red" into ``brand``, ``model`` and ``color`` columns.

    The result is only meaningful for rows that satisfy ``VALID_AUTO_FORMAT``.
    """
    return sales.selectExpr(
        "*",
        "substring_index(auto, ' ', 1) AS brand",
        "substr(substring_index(auto, ',', 1), instr(auto, ' ') + 1) AS model",
        "substr(auto, instr(auto, ',') + 2) AS color",
    )


def get_valid_sales(raw_df: DataFrame) -> DataFrame:
    """Return the sales that pass validation, with ``auto`` parsed and null discounts set to 0."""
    return filter_valid_rows(split_auto(raw_df), SALE_RULES).fillna({"discount": 0})


def get_rejected_sales(raw_df: DataFrame) -> DataFrame:
    """Return the sales that fail validation, with their original columns and a ``reason``."""
    return filter_invalid_rows(split_auto(raw_df), SALE_RULES).select(
        *raw_df.columns, "reason"
    )


def find_sale_violations(raw_df: DataFrame) -> DataFrame:
    """Return the sale ``id`` and ``rule_name`` of every rule violation."""
    return find_rule_violations(split_auto(raw_df), SALE_RULES).select(
        "id", "rule_name"
    )


def deduplicate_orders(valid_df: DataFrame) -> DataFrame:
    """Return the distinct orders. A sale re-exported under a new id counts as a duplicate."""
    return valid_df.select(*ORDER_KEY).distinct()


def get_first_model_sales(valid_df: DataFrame) -> DataFrame:
    """Return the first sale for each brand, model and origin.

    The result is a smaller, equivalent input for :func:`get_brand_countries` and :func:`get_car_models`.
    """
    return earliest_per_key(
        valid_df, [*CAR_KEY, "brand_origin"], "id", ["id", "gasoline_consumption"]
    )


def get_brand_countries(valid_df: DataFrame) -> DataFrame:
    """Return each ``brand`` with its ``country``, which may be null."""
    return earliest_per_key(
        valid_df.withColumnRenamed("brand_origin", "country"),
        ["brand"],
        "id",
        ["country"],
    )


def get_car_models(valid_df: DataFrame) -> DataFrame:
    """Return each brand and model with its fuel consumption."""
    return earliest_per_key(valid_df, CAR_KEY, "id", ["gasoline_consumption"])


def get_customer_discounts(valid_df: DataFrame) -> DataFrame:
    """Return each customer with their discount."""
    return earliest_per_key(valid_df, CUSTOMER_KEY, "id", ["discount"])


def with_country_and_discount(valid_df: DataFrame) -> DataFrame:
    """Enrich each sale with the resolved brand ``country`` and customer ``discount``, replacing its own values."""
    countries, discounts = run_concurrently(
        valid_df.sparkSession,
        lambda: snapshot(
            get_brand_countries(get_first_model_sales(valid_df)), "brand-countries"
        ),
        lambda: snapshot(get_customer_discounts(valid_df), "buyers"),
    )
    return (
        valid_df.select(*ORDER_KEY)
        .join(countries, "brand")
        .join(discounts, CUSTOMER_KEY)
    )


def find_lookup_conflicts(valid_df: DataFrame) -> DataFrame:
    """Return brands, cars and customers with conflicting attributes, and the id of the sale that takes precedence."""

    def aggregate_counts(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy(*columns).agg(
            F.expr("count(*) AS value_count"),
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("min(id) AS id"),
        )

    def find_conflicts(
        df: DataFrame, lookup_name: str, key_cols: list[str], value_col: str
    ) -> DataFrame:
        key_1, key_2, *_ = *key_cols, "''"
        conflicts = aggregate_counts(
            aggregate_counts(df, *key_cols, value_col), *key_cols
        ).filter("value_count > 1")
        label_exprs = [
            f"'{lookup_name}' AS lookup",
            f"{key_1} AS key_1",
            f"{key_2} AS key_2",
        ]
        return conflicts.selectExpr(
            *label_exprs, "value_count", "sale_count", "id AS first_id"
        )

    sales_with_count = valid_df.selectExpr("*", "1 AS sale_count")
    # Spark computes this once for both lookups that use it.
    model_counts = aggregate_counts(
        sales_with_count, *CAR_KEY, "brand_origin", "gasoline_consumption"
    )
    return (
        find_conflicts(model_counts, "brand_country", ["brand"], "brand_origin")
        .union(
            find_conflicts(
                model_counts, "car_consumption", CAR_KEY, "gasoline_consumption"
            )
        )
        .union(
            find_conflicts(
                sales_with_count, "customer_discount", CUSTOMER_KEY, "discount"
            )
        )
    )
