"""Rail jobs that read a directory of input tables. Without an ``output_dir``, they write to a scratch warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.rail import (
    clients,
    database,
    freight,
    procedures,
    rolling_stock,
    stations,
)
from tallyloom.plans.rail import feed as messages
from tallyloom.plans.rail.tables import (
    CARS,
    CLIENT_TABLES,
    FREIGHT_TABLES,
    ROUTES,
    STATIONS,
)
from tallyloom.sources.inputs import read_input
from tallyloom.sources.loading import enforce_constraints
from tallyloom.sources.warehouse import Version, open_warehouse


def build_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one database of clients, freight and rolling stock, and return a denormalized view of the shipments."""
    warehouse = open_warehouse(spark, output_dir)
    database.build_database(warehouse, data_dir)
    return database.build_shipment_overview(warehouse.current())


def load_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load clients, speeds, discounts and waybills, and return each client with their discount and shipments."""
    with open_warehouse(spark, output_dir).change() as txn:
        clients.rebuild_clients(txn, data_dir)
        enforce_constraints(txn, CLIENT_TABLES)
    return clients.summarize_clients(txn)


def load_freight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load stations, shipments and routes, and return each stored stop with its shipment."""
    with open_warehouse(spark, output_dir).change() as txn:
        freight.rebuild_freight(txn, read_input(spark, data_dir, "rail_feed"))
        enforce_constraints(txn, FREIGHT_TABLES)
    return freight.build_itineraries(txn)


def load_rolling_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert car types, cars, passports, trains and couplings, and return each coupling with its train and car."""
    warehouse = open_warehouse(spark, output_dir)
    rolling_stock.load_rolling_stock(
        warehouse, read_input(spark, data_dir, "rail_feed")
    )
    return rolling_stock.get_train_composition(warehouse.current())


def merge_trains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert trains from the feed regardless of message age, and return the action taken on each train."""
    return rolling_stock.merge_trains(
        open_warehouse(spark, output_dir), read_input(spark, data_dir, "rail_feed")
    )


def retire_cars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detached_before: datetime = datetime(2024, 10, 1),
    entered_before: date = date(2010, 1, 1),
) -> DataFrame:
    """Delete expired couplings and retire old cars. Rolling stock is loaded from the feed first if it is missing."""
    warehouse = open_warehouse(spark, output_dir)
    if CARS.name not in warehouse.current().tables:
        rolling_stock.load_rolling_stock(
            warehouse, read_input(spark, data_dir, "rail_feed")
        )
    return rolling_stock.retire_cars(warehouse, detached_before, entered_before)


def backfill_shipment_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link every shipment to the coupling that carries it, and return it with that train and car."""
    warehouse = open_warehouse(spark, output_dir)
    freight.link_shipments(warehouse, read_input(spark, data_dir, "rail_feed"))
    return freight.get_shipment_carriers(warehouse.current())


def close_railway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, railway: int = 13
) -> DataFrame:
    """Delete a railway's stations, cascading to their stops, and return the remaining stops."""
    warehouse = open_warehouse(spark, output_dir)
    stations.close_railway(
        warehouse, *_load_stations_and_stops(warehouse.current(), data_dir), railway
    )
    return warehouse.read(ROUTES.name)


def close_unused_railways(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the stations of railways that no route uses, and return the outcome for each station."""
    warehouse = open_warehouse(spark, output_dir)
    return stations.close_unused_railways(
        warehouse, *_load_stations_and_stops(warehouse.current(), data_dir)
    )


def wind_down_railway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, railway: int = 13
) -> DataFrame:
    """Delete a railway's stations that no train references, and their stops. An empty warehouse is populated first."""
    warehouse = open_warehouse(spark, output_dir)
    if not warehouse.current().tables:
        database.build_database(warehouse, data_dir)
    return procedures.decommission_railway(warehouse, railway)


def _load_stations_and_stops(
    snapshot: Version, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored stations and stops. A missing table is derived from the feed, with arrival dates unparsed."""
    feed = read_input(snapshot.spark, data_dir, "rail_feed")

    def read_or_default(name: str, default_df: DataFrame) -> DataFrame:
        return snapshot.read(name) if name in snapshot.tables else default_df

    stops = messages.explode_route_stops(messages.get_latest_shipments(feed))
    return read_or_default(
        STATIONS.name, messages.get_referenced_stations(feed)
    ), read_or_default(ROUTES.name, stops)
