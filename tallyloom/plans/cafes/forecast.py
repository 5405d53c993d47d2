"""Forecast daily check amounts.

A cafe's log check amount is modelled as a level plus a yearly trend plus a day-of-week effect. Most cafes have sparse
data, so each cafe's trend and weekly seasonality are shrunk towards the global estimates, with stronger shrinkage for
fewer observations. Fitting needs only sums per cafe and weekday, so it takes two aggregations at any scale.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate
from tallyloom.sources.scratch import snapshot

# Strength of shrinkage towards the global estimates, in observations per weekday and squared years respectively.
WEEKDAY_PRIOR = 8.0
TREND_PRIOR = 4.0

# Minimum and maximum check amounts a report can contain.
CHECK_AMOUNT_RANGE = (0.01, 9999.99)

_WEEKDAYS = range(7)


def get_observations(reports_df: DataFrame) -> DataFrame:
    """Return the maximum positive check per cafe and date as ``actual_check``."""
    valid_df = reports_df.filter(
        "cafe_name IS NOT NULL AND report_date IS NOT NULL AND avg_check > 0"
    )
    return valid_df.groupBy("cafe_name", "report_date").agg(
        F.expr("max(avg_check) AS actual_check")
    )


def fit(history_df: DataFrame, origin: date) -> DataFrame:
    """Fit each cafe's yearly ``trend`` and its ``levels`` at ``origin``, one per weekday starting with Monday."""
    features_df = history_df.selectExpr(
        "cafe_name",
        "weekday(report_date) AS weekday",
        f"{_years_since_sql(origin)} AS t",
        "ln(actual_check) AS y",
    )
    moments = [
        "count(*) AS n",
        "sum(t) AS t",
        "sum(y) AS y",
        "sum(t * t) AS tt",
        "sum(t * y) AS ty",
    ]
    sums_df = features_df.groupBy("cafe_name", "weekday").agg(*map(F.expr, moments))
    window_sql = "OVER (PARTITION BY cafe_name)"
    sums_df = snapshot(
        sums_df.selectExpr(
            "*", f"sum(y) {window_sql} / sum(n) {window_sql} AS cafe_mean"
        ),
        "check-sums",
    )
    global_trend, global_seasonality = _fit_global_trend_and_seasonality(sums_df)

    # Remove the global weekly seasonality, then fit a linear trend per cafe with ridge regression.
    global_effect = f"{global_seasonality}[weekday]"
    adjusted_df = sums_df.withColumns(
        {
            "y": F.expr(f"y - n * {global_effect}"),
            "ty": F.expr(f"ty - t * {global_effect}"),
        }
    )
    cross_products = "sum(ty) - sum(t) * sum(y) / sum(n)"
    sum_of_squares = "sum(tt) - sum(t) * sum(t) / sum(n)"
    trend = f"(({cross_products} + {TREND_PRIOR * global_trend}D) / ({sum_of_squares} + {TREND_PRIOR}D))"
    level = f"((sum(y) - {trend} * sum(t)) / sum(n))"

    def build_level_sql(weekday: int) -> str:
        n, t, y = (f"sum(IF(weekday = {weekday}, {name}, 0))" for name in "nty")
        cafe_effect = (
            f"({y} - {trend} * {t} - {level} * {n}) / ({n} + {WEEKDAY_PRIOR}D)"
        )
        return f"{level} + {global_seasonality}[{weekday}] + {cafe_effect}"

    levels = f"array({', '.join(map(build_level_sql, _WEEKDAYS))})"
    return adjusted_df.groupBy("cafe_name").agg(
        F.expr(f"{trend} AS trend"), F.expr(f"{levels} AS levels")
    )


def predict(df: DataFrame, model_df: DataFrame, origin: date) -> DataFrame:
    """Add a ``forecast`` for each ``cafe_name`` and ``report_date``. Cafes missing from the model are dropped."""
    raw_forecast = (
        f"exp(levels[weekday(report_date)] + trend * {_years_since_sql(origin)})"
    )
    forecast = f"round(least(greatest({raw_forecast}, {CHECK_AMOUNT_RANGE[0]}D), {CHECK_AMOUNT_RANGE[1]}D), 2) AS forecast"
    return join_aggregate(df, model_df, ["cafe_name"]).selectExpr(*df.columns, forecast)


def forecast_checks(reports_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on reports before ``cutoff`` and return actual and forecast checks for reports on or after it."""
    model_df = fit(
        get_observations(reports_df.filter(F.col("report_date") < cutoff)), cutoff
    )
    return predict(
        get_observations(reports_df.filter(F.col("report_date") >= cutoff)),
        model_df,
        cutoff,
    )


def _fit_global_trend_and_seasonality(sums_df: DataFrame) -> tuple[float, str]:
    """Return the global trend and a SQL array of weekday effects. Collects at most seven rows to the driver."""
    weekday_stats = (
        sums_df.groupBy("weekday")
        .agg(
            F.expr("sum(y - n * cafe_mean) / sum(n) AS effect"),
            F.expr("sum(ty - t * y / n) AS covariation"),
            F.expr("sum(tt - t * t / n) AS spread"),
        )
        .collect()
    )
    trend = sum(row.covariation for row in weekday_stats) / (
        sum(row.spread for row in weekday_stats) + TREND_PRIOR
    )
    effects = {row.weekday: row.effect for row in weekday_stats}
    return (
        trend,
        f"array({', '.join(f'{effects.get(weekday, 0.0)}D' for weekday in _WEEKDAYS)})",
    )


def _years_since_sql(origin: date) -> str:
    return f"(datediff(report_date, DATE '{origin}') / 365.25D)"
