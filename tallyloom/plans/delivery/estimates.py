"""Estimated metrics: approximate active user counts and the risk that an order goes unpaid."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_literal
from tallyloom.plans.delivery.order_reports import get_payment_states

# A HyperLogLog sketch with 2^15 buckets has a relative error of about 0.6%.
SKETCH_BITS = 15

# Features available at order time. Each group lists alternative encodings with at most 1,024 distinct values.
# At most one feature per group is selected, using only orders before the cutoff.
RISK_FEATURE_GROUPS = {
    "device": ["pmod(hash(lower(trim(device_type))), 1024)"],
    "city": ["pmod(city_id, 1024)"],
    "time of day": [
        "hour(order_dt)",
        *(f"hour(order_dt) div {hours}" for hours in (2, 3, 4, 6)),
    ],
    "day": ["weekday(order_dt)", "weekday(order_dt) >= 5"],
    "size": [
        *(
            f"floor(log({base}, greatest({cost}, 1)))"
            for cost in ("final_cost", "total_cost")
            for base in (2, 4)
        ),
        "floor(log2(array_size(order_items) + 1))",
    ],
    "discount": ["coalesce(discount, 0) > 0", "floor(log2(greatest(discount, 1)))"],
}
FEATURES = [feature for group in RISK_FEATURE_GROUPS.values() for feature in group]

# One in this many historical orders is held out as the validation set for feature selection.
VALIDATION_HOLDOUT = 3

# Smooth each feature value with this many pseudo-orders at the base rate, so rare values do not get extreme weights.
PRIOR_ORDERS = 30


def estimate_active_users(orders: DataFrame) -> DataFrame:
    """Return the exact order count and approximate distinct user count per city and month."""
    valid_orders = orders.filter("city_id IS NOT NULL AND order_dt IS NOT NULL")
    return valid_orders.groupBy(
        "city_id", F.expr("trunc(date(order_dt), 'MONTH') AS month_start")
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(user_id, {SKETCH_BITS})) AS active_users"
        ),
    )


@dataclass(frozen=True)
class Scorecard:
    """Models the log-odds that an order goes unpaid as an intercept (``base``) plus a weight of evidence per feature."""

    base: float
    weights: dict[str, dict[int, float]]

    @classmethod
    def fit(cls, counts: Sequence[Row]) -> "Scorecard":
        """Fit the weights from the ``orders`` and ``unpaid`` counts per feature index (``trait``) and ``value``."""
        unpaid_counts, order_counts = Counter(), Counter()
        for row in counts:
            unpaid_counts[FEATURES[row.trait], row.value] += row.unpaid
            order_counts[FEATURES[row.trait], row.value] += row.orders
        base_rate = (unpaid_counts.total() / len(FEATURES) + 1) / (
            order_counts.total() / len(FEATURES) + 2
        )
        weights: dict[str, dict[int, float]] = {}
        for feature, value in sorted(order_counts):
            smoothed_rate = (
                unpaid_counts[feature, value] + PRIOR_ORDERS * base_rate
            ) / (order_counts[feature, value] + PRIOR_ORDERS)
            weights.setdefault(feature, {})[value] = _log_odds(
                smoothed_rate
            ) - _log_odds(base_rate)
        return cls(_log_odds(base_rate), weights)

    def risk(self, features: Sequence[str]) -> Column:
        """Return the probability that an order goes unpaid given ``features``. Unseen values have zero weight."""
        logit_terms = [f"{self.base}D"]
        for feature in (feature for feature in features if feature in self.weights):
            entries = ", ".join(
                f"{value}, {weight}D" for value, weight in self.weights[feature].items()
            )
            logit_terms.append(
                f"coalesce(try_element_at(map({entries}), {_feature_value_sql(feature)}), 0)"
            )
        return F.expr(f"1 / (1 + exp(-({' + '.join(logit_terms)})))")

    def useful_traits(self, validation_df: DataFrame) -> list[str]:
        """Select each group's best feature by validation log-likelihood, if it beats the intercept-only baseline."""
        risks = [self.risk(features) for features in [[], *zip(FEATURES)]]
        log_likelihoods = (
            F.sum(F.log(F.when(F.col("unpaid"), risk).otherwise(1 - risk)))
            for risk in risks
        )
        baseline, *feature_scores = validation_df.agg(
            *map(F.zeroifnull, log_likelihoods)
        ).first()
        scores = dict(zip(FEATURES, feature_scores))
        return [
            best
            for group in RISK_FEATURE_GROUPS.values()
            if scores[best := max(group, key=scores.get)] > baseline
        ]


def predict_unpaid_risk(
    orders: DataFrame, statuses: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders before ``cutoff`` and return the predicted ``risk`` and actual outcome of each later order.

    Features are selected using a train/validation split of the historical orders. The final model is refit on both.
    """
    labelled = orders.join(get_payment_states(statuses), "order_id")
    before_cutoff = F.col("order_dt") < timestamp_literal(cutoff)
    history = labelled.filter(before_cutoff).withColumn(
        "held_back", F.pmod(F.hash("order_id"), VALIDATION_HOLDOUT) == 0
    )
    feature_values = history.select(
        "*",
        F.expr(
            f"posexplode(array({', '.join(map(_feature_value_sql, FEATURES))})) AS (trait, value)"
        ),
    )
    agg_exprs = F.expr("count_if(unpaid) AS unpaid"), F.expr("count(*) AS orders")
    counts = (
        feature_values.groupBy("held_back", "trait", "value").agg(*agg_exprs).collect()
    )
    features = Scorecard.fit(
        [row for row in counts if not row.held_back]
    ).useful_traits(history.filter("held_back"))
    return labelled.filter(~before_cutoff).select(
        "order_id", "unpaid", Scorecard.fit(counts).risk(features).alias("risk")
    )


def _feature_value_sql(trait: str) -> str:
    return f"coalesce(int({trait}), -1)"


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
