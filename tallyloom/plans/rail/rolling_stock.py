"""Incremental loads and maintenance for cars, passports, trains and couplings. All loads are idempotent."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import timestamp_literal
from tallyloom.operators.checks import filter_invalid_rows, filter_valid_rows
from tallyloom.operators.joins import join_aggregate
from tallyloom.operators.mutations import delete, upsert
from tallyloom.plans.rail import feed as messages
from tallyloom.plans.rail.tables import (
    CAR_TYPE_ROWS,
    CAR_TYPES,
    CARS,
    COUPLINGS,
    PASSPORTS,
    ROLLING_STOCK_TABLES,
    TRAINS,
)
from tallyloom.schema import Rules, Table
from tallyloom.session import run_concurrently
from tallyloom.sources.inputs import INPUT_COLUMNS
from tallyloom.sources.literals import from_rows
from tallyloom.sources.loading import enforce_constraints, insert_unseen, upsert_into
from tallyloom.sources.warehouse import Transaction, Version, Warehouse

REJECTED_MESSAGES = Table(
    "rejected_messages",
    {**INPUT_COLUMNS["rail_feed"], "reason": "string"},
    primary_key=("feed_id",),
)


def upsert_rolling_stock(
    txn: Transaction, feed: DataFrame, rules: Rules = messages.MESSAGE_RULES
) -> None:
    """Upsert the five rolling stock tables from ``feed``, preserving existing keys, and quarantine invalid messages.

    Rows record their source ``feed_id`` and are only overwritten by a later one, so batches may arrive out of order.
    """
    valid_df = filter_valid_rows(feed, rules)
    latest_cars = messages.get_latest_cars(valid_df)
    merge = partial(upsert_into, txn, newest_by="feed_id")
    cars, trains, *_ = run_concurrently(
        txn.spark,
        lambda: merge(CARS, latest_cars),
        lambda: merge(TRAINS, messages.get_latest_trains(valid_df)),
        lambda: upsert_into(
            txn, CAR_TYPES, from_rows(txn.spark, CAR_TYPE_ROWS, CAR_TYPES.columns)
        ),
        lambda: insert_unseen(
            txn, REJECTED_MESSAGES, filter_invalid_rows(feed, rules).distinct()
        ),
    )
    car_ids = cars.select("car_number", "car_id")
    train_ids = trains.select("train_number", "train_id")
    couplings = (
        messages.get_latest_couplings(valid_df)
        .join(train_ids, "train_number")
        .join(car_ids, "car_number")
    )
    run_concurrently(
        txn.spark,
        lambda: merge(PASSPORTS, latest_cars.join(car_ids, "car_number")),
        lambda: merge(COUPLINGS, couplings),
    )


def load_rolling_stock(warehouse: Warehouse, feed: DataFrame) -> None:
    """Run :func:`upsert_rolling_stock` in its own transaction, enforcing constraints before the commit."""
    with warehouse.change() as txn:
        upsert_rolling_stock(txn, feed)
        enforce_constraints(txn, ROLLING_STOCK_TABLES)


def retire_cars(
    warehouse: Warehouse, detached_before: datetime, entered_before: date
) -> DataFrame:
    """Delete couplings that ended before ``detached_before``, then cars that entered service before ``entered_before``.

    Deleting a car cascades to its passport and is restricted by any remaining coupling. Returns every car that was
    stored at the start, with its remaining ``couplings`` count, its ``outcome`` and a ``has_passport`` flag.
    """
    with warehouse.change() as txn:
        is_expired = F.col("detach_date") < timestamp_literal(detached_before)
        retained = txn.read(COUPLINGS.name).filter(~is_expired.eqNullSafe(True))
        coupling_counts = (
            txn.replace(COUPLINGS.name, retained)
            .groupBy("car_id")
            .agg(F.expr("count(*) AS couplings"))
        )
        cars = txn.read(CARS.name).join(
            txn.read(PASSPORTS.name).select("car_id", "date_entry"), "car_id", "left"
        )
        outcome = F.when(F.col("couplings") > 0, "refused").otherwise("deleted")
        labeled = cars.join(coupling_counts, "car_id", "left").fillna({"couplings": 0})
        labeled = labeled.withColumn(
            "outcome",
            F.when(F.col("date_entry") < entered_before, outcome).otherwise("kept"),
        )
        outcomes = txn.replace("car_retirements", labeled)

        table_dfs = {CARS.name: outcomes, PASSPORTS.name: txn.read(PASSPORTS.name)}
        remaining = delete(
            table_dfs, [CARS, PASSPORTS], CARS.name, F.col("outcome") == "deleted"
        )
        txn.replace_all(
            {
                table.name: table.conform(remaining[table.name])
                for table in (CARS, PASSPORTS)
            }
        )
        enforce_constraints(txn, [PASSPORTS, COUPLINGS])
    return outcomes.join(
        txn.read(PASSPORTS.name).select("car_id", "passport_id"), "car_id", "left"
    ).selectExpr(
        "car_number",
        "date_entry",
        "couplings",
        "outcome",
        "passport_id IS NOT NULL AS has_passport",
    )


def get_train_composition(snapshot: Version) -> DataFrame:
    """Return every stored coupling joined to its train, its car and the car's passport."""
    cars = snapshot.read(CARS.name).join(snapshot.read(PASSPORTS.name), "car_id")
    train_couplings = snapshot.read(COUPLINGS.name).join(
        snapshot.read(TRAINS.name), "train_id"
    )
    return join_aggregate(train_couplings, cars, ["car_id"]).select(
        *messages.COUPLING_KEY,
        "coupling_id",
        "train_id",
        "car_id",
        *messages.COUPLING_VALUES,
        *messages.TRAIN_VALUES,
        "car_type",
        "date_entry",
    )


def merge_trains(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert trains from a batch of messages, and return every stored train with the ``action`` taken on it."""
    incoming = messages.get_latest_trains(messages.get_valid_messages(batch))
    with warehouse.change() as txn:
        # Exclude feed_id from change detection, so a new message with the same values is reported as unchanged.
        actions = upsert(
            txn.read_or_empty(TRAINS), incoming.drop("feed_id"), TRAINS.match_key
        )
        trains = upsert_into(txn, TRAINS, incoming)
        enforce_constraints(txn, [TRAINS])
    return trains.drop("feed_id").join(
        actions.select("train_number", "action"), "train_number"
    )
