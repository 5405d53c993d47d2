"""Combine clients, freight and rolling stock into one database with referential integrity."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_aggregate, flag_known_keys
from tallyloom.plans.rail import clients, freight, rolling_stock, tables
from tallyloom.plans.rail.feed import MESSAGE_RULES
from tallyloom.plans.rail.tables import (
    CARS,
    COUPLINGS,
    PASSPORTS,
    SHIPMENTS,
    STATIONS,
    TRAINS,
    WAYBILLS,
)
from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import read_input
from tallyloom.sources.loading import enforce_constraints
from tallyloom.sources.warehouse import Transaction, Version, Warehouse


def _with_foreign_keys(table: Table, *foreign_keys: ForeignKey) -> Table:
    return replace(table, foreign_keys=(*table.foreign_keys, *foreign_keys))


_SHIPMENT_FK = ForeignKey("shipment_id", SHIPMENTS.name, "shipment_id")

FULL_SHIPMENTS = _with_foreign_keys(
    replace(
        SHIPMENTS,
        columns={**SHIPMENTS.columns, **WAYBILLS.columns, "coupling_id": "bigint"},
    ),
    *WAYBILLS.foreign_keys,
    ForeignKey("coupling_id", COUPLINGS.name, "coupling_id"),
)

FULL_TRAINS = _with_foreign_keys(
    TRAINS,
    *(
        ForeignKey(f"{end}_station", STATIONS.name, "station_code")
        for end in ("departure", "arrival")
    ),
)

FULL_COUPLINGS = _with_foreign_keys(COUPLINGS, _SHIPMENT_FK)

DATABASE_TABLES = (
    *(
        tables.SPEEDS,
        tables.CLIENTS,
        tables.DISCOUNTS,
        STATIONS,
        tables.ROUTES,
        tables.CAR_TYPES,
        CARS,
        PASSPORTS,
    ),
    *(FULL_SHIPMENTS, FULL_TRAINS, FULL_COUPLINGS),
)
"""All rail tables, including the foreign keys between datasets that are otherwise loaded separately."""


def build_database(warehouse: Warehouse, data_dir: str) -> None:
    """Sync all rail tables with the full inputs in one validated transaction, preserving existing keys.

    Shipments with a rejected waybill are excluded, and messages for unknown shipments do not update rolling stock.
    """
    feed_df = read_input(warehouse.spark, data_dir, "rail_feed")
    with warehouse.change() as txn:
        clients.rebuild_clients(txn, data_dir, feed_df.select("shipment_id").distinct())
        freight.rebuild_freight(
            txn, feed_df, barred=txn.read(clients.REJECTED_WAYBILLS.name)
        )
        shipments_df = txn.read(SHIPMENTS.name)

        messages_df = flag_known_keys(
            feed_df, "shipment_id", shipments_df.select("shipment_id")
        )
        _retract_messages(
            txn,
            messages_df.filter("NOT known_shipment_id").select("feed_id").distinct(),
        )
        rolling_stock.upsert_rolling_stock(
            txn, messages_df, {**MESSAGE_RULES, "unknown_shipment": "known_shipment_id"}
        )

        with_waybills_df = shipments_df.join(
            txn.read(WAYBILLS.name), "shipment_id", "left"
        )
        with_carriers_df = freight.with_carrier(
            with_waybills_df, txn.read(COUPLINGS.name)
        )
        txn.replace(SHIPMENTS.name, FULL_SHIPMENTS.conform(with_carriers_df))
        txn.drop(WAYBILLS.name)
        enforce_constraints(txn, DATABASE_TABLES)


def require_database(version: Version) -> None:
    """Raise ``LookupError`` unless the full database exists. Separately loaded datasets do not enforce all keys."""
    for table in DATABASE_TABLES:
        if (
            table.name not in version.tables
            or not table.columns.keys() <= version.tables[table.name].columns.keys()
        ):
            raise LookupError(
                f"{version.root.path} lacks the whole database's table {table.name}; build it first"
            )


def get_station_usage(version: Version) -> DataFrame:
    """Return each station with counts of its route ``stops`` and departing or arriving ``trains``."""
    stops_df = version.read(tables.ROUTES.name).selectExpr(
        "station_code", "true AS is_stop"
    )
    endpoints_expr = "explode(array_distinct(array(departure_station, arrival_station))) AS station_code"
    references_df = stops_df.union(
        version.read(TRAINS.name).selectExpr(endpoints_expr, "false AS is_stop")
    )
    counts_df = references_df.groupBy("station_code").agg(
        F.expr("count_if(is_stop) AS stops"), F.expr("count_if(NOT is_stop) AS trains")
    )
    return (
        version.read(STATIONS.name)
        .join(counts_df, "station_code", "left")
        .fillna(0, ["stops", "trains"])
    )


def build_shipment_overview(version: Version) -> DataFrame:
    """Return each shipment with its clients, tariff, stop and coupling counts, and assigned train and car."""

    def count_per_shipment(table: Table, alias: str) -> DataFrame:
        return (
            version.read(table.name)
            .groupBy("shipment_id")
            .agg(F.count("*").alias(alias))
        )

    clients_df = version.read(tables.CLIENTS.name)
    senders_df = clients_df.join(
        version.read(tables.DISCOUNTS.name), "client_id", "left"
    )
    train_couplings_df = version.read(COUPLINGS.name).join(
        version.read(TRAINS.name), "train_id"
    )
    carriers_df = train_couplings_df.join(version.read(CARS.name), "car_id")
    overview_df = version.read(SHIPMENTS.name)
    for counts_df in (
        count_per_shipment(tables.ROUTES, "stops"),
        count_per_shipment(COUPLINGS, "couplings"),
    ):
        overview_df = overview_df.join(counts_df, "shipment_id", "left")
    for lookup_df in (
        senders_df.selectExpr(
            "client_id AS sender_id", "client_name AS sender_name", "discount"
        ),
        clients_df.selectExpr(
            "client_id AS receiver_id", "client_name AS receiver_name"
        ),
        version.read(tables.SPEEDS.name).select("speed_id", "coeff"),
        carriers_df.select(
            "coupling_id", "train_number", "car_number", "arrival_station"
        ),
    ):
        overview_df = join_aggregate(
            overview_df, lookup_df, lookup_df.columns[:1], "left"
        )
    return overview_df.fillna(0, ["stops", "couplings"]).select(
        *(
            "shipment_id",
            "sender_name",
            "receiver_name",
            "coeff",
            "discount",
            "stops",
            "couplings",
        ),
        *("train_number", "car_number", "arrival_station"),
    )


def _retract_messages(txn: Transaction, retracted_ids_df: DataFrame) -> None:
    """Null ``feed_id`` and ``shipment_id`` on rows from retracted messages, so any valid message can overwrite them."""
    for table in (
        table
        for table in (CARS, PASSPORTS, TRAINS, COUPLINGS)
        if table.name in txn.tables
    ):
        flagged_df = txn.read(table.name).join(
            retracted_ids_df.withColumn("void", F.lit(True)), "feed_id", "left"
        )
        if not flagged_df.filter("void").isEmpty():
            cols_to_clear = {"feed_id", "shipment_id"} & table.columns.keys()
            updates = {
                name: F.expr(f"IF(void, NULL, {name})") for name in cols_to_clear
            }
            txn.replace(table.name, table.conform(flagged_df.withColumns(updates)))
