"""Batch write operations on the rail database, driven by request DataFrames of any size.

All key constraints are enforced. A call that would violate one raises ``IntegrityError`` and changes nothing.
The inputs remain the source of truth: rebuilding the database restores the records they contain.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.checks import require_no_violations, find_rule_violations
from tallyloom.plans.rail.database import (
    DATABASE_TABLES,
    FULL_COUPLINGS,
    FULL_SHIPMENTS,
    FULL_TRAINS,
    require_database,
    get_station_usage,
)
from tallyloom.plans.rail.feed import COUPLING_KEY
from tallyloom.plans.rail.tables import (
    CARS,
    DEFAULT_CAR_TYPE,
    DISCOUNTS,
    PASSPORTS,
    STATIONS,
)
from tallyloom.schema import Table
from tallyloom.sources.loading import (
    delete_from,
    enforce_constraints,
    insert_in_order,
    restart_sequence,
    upsert_into,
)
from tallyloom.sources.scratch import snapshot
from tallyloom.sources.warehouse import Transaction, Warehouse

_COUPLING_FK_RULES = {
    "unknown_train": "train_id IS NOT NULL",
    "unknown_car": "car_id IS NOT NULL",
}

_GRANTED_DISCOUNTS = replace(DISCOUNTS, serial="discount_id")


def upsert_cars(warehouse: Warehouse, cars_df: DataFrame) -> None:
    """Upsert cars (``car_number``, ``car_type``, ``date_entry``) and one passport per car.

    Existing cars and passports keep their keys. A null type uses the default, while a null date is stored as null.
    """
    with _transaction(warehouse) as txn:
        with_defaults_df = cars_df.select("car_number", "car_type").fillna(
            {"car_type": DEFAULT_CAR_TYPE}
        )
        keys_df = upsert_into(txn, CARS, with_defaults_df).select(
            "car_number", "car_id"
        )
        enforce_constraints(txn, [CARS])
        upsert_into(
            txn,
            PASSPORTS,
            cars_df.join(keys_df, "car_number").select("car_id", "date_entry"),
        )
        enforce_constraints(txn, [PASSPORTS])


def upsert_trains(warehouse: Warehouse, trains_df: DataFrame) -> None:
    """Upsert trains by ``train_number``. Referenced stations must exist; omitted columns keep their values."""
    with _transaction(warehouse) as txn:
        upsert_into(txn, FULL_TRAINS, trains_df.drop(FULL_TRAINS.serial))
        enforce_constraints(txn, [FULL_TRAINS])


def upsert_couplings(warehouse: Warehouse, couplings_df: DataFrame) -> None:
    """Upsert couplings between existing trains and cars, identified by ``train_number`` and ``car_number``.

    A coupling with a ``shipment_id`` becomes that shipment's carrier. If a carrier no longer references its shipment,
    the shipment is reassigned to its latest remaining coupling, if any.
    """
    with _transaction(warehouse) as txn:
        trains_df = txn.read(FULL_TRAINS.name).select("train_number", "train_id")
        cars_df = txn.read(CARS.name).select("car_number", "car_id")
        requests_df = couplings_df.drop(
            FULL_COUPLINGS.serial, *FULL_COUPLINGS.match_key
        )
        keyed_df = snapshot(
            requests_df.join(trains_df, "train_number", "left").join(
                cars_df, "car_number", "left"
            ),
            "couplings",
        )
        violations_df = find_rule_violations(keyed_df, _COUPLING_FK_RULES).select(
            *COUPLING_KEY, "rule_name"
        )
        require_no_violations(
            violations_df, "only stored trains and cars can be coupled"
        )
        upsert_into(txn, FULL_COUPLINGS, keyed_df)
        enforce_constraints(txn, [FULL_COUPLINGS])
        _assign_carriers(txn, keyed_df)


def grant_discounts(warehouse: Warehouse, discounts_df: DataFrame) -> DataFrame:
    """Insert and return discounts for existing clients that have none. Keys are assigned in ``client_id`` order."""
    with _transaction(warehouse) as txn:
        # Discounts loaded from the inputs already have keys, so the sequence may be behind the highest one.
        restart_sequence(txn, _GRANTED_DISCOUNTS, txn.read(DISCOUNTS.name))
        inserted_df = insert_in_order(
            txn,
            _GRANTED_DISCOUNTS,
            discounts_df.select("client_id", "discount"),
            ["client_id"],
        )
        enforce_constraints(txn, [DISCOUNTS])
    return inserted_df


def delete_cars(warehouse: Warehouse, cars_df: DataFrame) -> None:
    """Delete cars and their passports by ``car_number``. The whole call fails if a coupling references any of them."""
    with _transaction(warehouse) as txn:
        delete_from(txn, DATABASE_TABLES, CARS, cars_df.select("car_number"))


def delete_stations(
    warehouse: Warehouse, stations_df: DataFrame, cascade: bool = False
) -> None:
    """Delete stations by ``station_code``. The whole call fails if a train departs from or arrives at any of them.

    Route stops also block the delete unless ``cascade`` is set, in which case they are deleted too.
    """
    tables = (
        DATABASE_TABLES
        if cascade
        else [_with_restrict_on_delete(table) for table in DATABASE_TABLES]
    )
    with _transaction(warehouse) as txn:
        delete_from(txn, tables, STATIONS, stations_df.select("station_code"))


def decommission_railway(warehouse: Warehouse, railway: int) -> DataFrame:
    """Delete a railway's stations that no train references, cascading to their route stops.

    Returns every station that existed before the call, with its ``stops``, ``trains`` and ``outcome``: ``deleted``,
    ``refused``, or ``kept`` if it belongs to another railway.
    """
    delete_outcome = F.when(F.col("trains") > 0, "refused").otherwise("deleted")
    outcome = F.when(F.col("railway") == railway, delete_outcome).otherwise("kept")
    with _transaction(warehouse) as txn:
        outcomes_df = txn.replace(
            "railway_wind_down", get_station_usage(txn).withColumn("outcome", outcome)
        )
        delete_from(
            txn,
            DATABASE_TABLES,
            STATIONS,
            outcomes_df.filter("outcome = 'deleted'").select("station_code"),
        )
    return outcomes_df


def _assign_carriers(txn: Transaction, requests_df: DataFrame) -> None:
    shipments_df = txn.read(FULL_SHIPMENTS.name)
    coupling_join_keys = FULL_COUPLINGS.match_key
    carrier_join_keys = ["shipment_id", "coupling_id"]
    carriers_df = (
        txn.read(FULL_COUPLINGS.name)
        .filter("shipment_id IS NOT NULL")
        .join(
            requests_df.selectExpr(*coupling_join_keys, "true AS requested"),
            coupling_join_keys,
            "left",
        )
        .join(
            shipments_df.selectExpr(*carrier_join_keys, "true AS carrying"),
            carrier_join_keys,
            "left",
        )
        .groupBy("shipment_id")
        .agg(
            F.expr(
                "max(struct(requested, carrying, feed_id, coupling_id)).coupling_id AS coupling_id"
            )
        )
    )
    updated_df = shipments_df.drop("coupling_id").join(
        carriers_df, "shipment_id", "left"
    )
    txn.replace(FULL_SHIPMENTS.name, FULL_SHIPMENTS.conform(updated_df))


def _with_restrict_on_delete(table: Table) -> Table:
    return replace(
        table,
        foreign_keys=tuple(
            replace(fk, on_delete="restrict") for fk in table.foreign_keys
        ),
    )


@contextmanager
def _transaction(warehouse: Warehouse) -> Iterator[Transaction]:
    with warehouse.change() as txn:
        require_database(txn)
        yield txn
        txn.compact_fragmented()
