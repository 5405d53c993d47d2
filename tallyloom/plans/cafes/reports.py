"""Reports on average checks and manager counts.

``sales`` is joined to ``restaurants`` on ``join_key``: ``cafe_name`` for raw reports, ``restaurant_uuid`` once stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import rounded_ratio
from tallyloom.operators.ranking import top_n
from tallyloom.plans.cafes.tables import CAFE_TYPES, DAILY_SALES, RESTAURANTS
from tallyloom.sources.entries import View

# Maps the columns of the top-by-check view to their Russian display names.
TOP_BY_CHECK_HEADINGS = {
    "cafe_type": "Тип заведения",
    "place": "Место",
    "type_order": "Номер типа",
    "cafe_name": "Название заведения",
    "avg_check": "Средний чек",
}


def build_top_by_check_view(join_key: str, limit: int = 3) -> View:
    """Build a view of the top restaurants of each type by average daily check, ranked before rounding."""
    select_list = ", ".join(
        f"{column} AS `{alias}`" for column, alias in TOP_BY_CHECK_HEADINGS.items()
    )
    sql = f"""
        WITH totals AS (
            SELECT {join_key}, sum(avg_check) AS total, count(avg_check) AS days FROM {{daily_sales}} GROUP BY ALL
        ),
        means AS (
            SELECT cafe_name, cafe_type, sum(total) / sum(days) AS mean
            FROM (SELECT DISTINCT {", ".join(_identity_columns(join_key))} FROM {{restaurants}}) JOIN totals USING ({join_key})
            GROUP BY ALL
        ),
        ranked AS (
            SELECT cafe_name, cafe_type, CAST(mean AS decimal(8,2)) AS avg_check,
                   int(array_position(array{CAFE_TYPES}, cafe_type)) AS type_order,
                   row_number() OVER (PARTITION BY cafe_type ORDER BY mean DESC NULLS FIRST, cafe_name) AS place
            FROM means
        )
        SELECT {select_list} FROM ranked WHERE place <= {limit}"""
    return View(sql, [RESTAURANTS.name, DAILY_SALES.name])


def yearly_check_changes(
    restaurants: DataFrame, sales: DataFrame, join_key: str, skip_year: int = 2023
) -> DataFrame:
    """Return each restaurant's yearly average check and percentage change from its previous year with sales.

    Sales in ``skip_year`` are excluded.
    """
    totals = (
        sales.filter(f"year(sale_date) != {skip_year}")
        .groupBy(join_key, F.expr("year(sale_date) AS sale_year"))
        .agg(F.expr("sum(avg_check) AS total"), F.expr("count(avg_check) AS days"))
    )
    yearly_totals = (
        totals.join(
            restaurants.select(*_identity_columns(join_key)).distinct(), join_key
        )
        .groupBy("cafe_name", "cafe_type", "sale_year")
        .agg(F.expr("struct(sum(total) AS total, sum(days) AS days) AS now"))
        .selectExpr(
            "*",
            "lag(now) OVER (PARTITION BY cafe_name, cafe_type ORDER BY sale_year) AS prev",
        )
    )
    change_pct = rounded_ratio(
        "100 * (now.total * prev.days - prev.total * now.days)",
        "prev.total * now.days",
        16,
    )
    return yearly_totals.selectExpr(
        "cafe_name",
        "cafe_type",
        "sale_year",
        f"{rounded_ratio('now.total', 'now.days', 8)} AS avg_check",
        f"{rounded_ratio('prev.total', 'prev.days', 8)} AS prev_avg_check",
        f"{change_pct} AS change_pct",
    )


def top_by_manager_count(manager_counts: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top cafe names by distinct manager count (the ``managers`` column)."""
    return top_n(
        manager_counts.select("cafe_name", "managers"),
        [F.desc("managers"), "cafe_name"],
        limit,
    )


def _identity_columns(join_key: str) -> list[str]:
    return list(dict.fromkeys([join_key, "cafe_name", "cafe_type"]))
