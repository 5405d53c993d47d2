"""Rail jobs that use only the existing database. ``books_dir`` is the ``output_dir`` of the job that built it."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.checks import find_constraint_violations
from tallyloom.operators.filters import equals_or_not_null
from tallyloom.plans.rail import database, freight, procedures, rolling_stock
from tallyloom.plans.rail.tables import (
    CARS,
    DISCOUNTS,
    PASSPORTS,
    ROUTES,
    STATIONS,
    TRAINS,
)
from tallyloom.schema import Table
from tallyloom.sources.inputs import INPUT_COLUMNS
from tallyloom.sources.literals import from_rows
from tallyloom.sources.warehouse import Version, Warehouse, existing_warehouse

_TYPES = {**INPUT_COLUMNS["rail_feed"], **DISCOUNTS.columns, **STATIONS.columns}


def save_car(
    spark: SparkSession,
    books_dir: str,
    car_number: int,
    car_type: int | None = None,
    date_entry: date | None = None,
) -> DataFrame:
    """Upsert a car and its passport, and return the stored record."""
    warehouse = existing_warehouse(spark, books_dir)
    procedures.upsert_cars(
        warehouse,
        _build_request_df(
            spark, car_number=car_number, car_type=car_type, date_entry=date_entry
        ),
    )
    version = warehouse.current()
    car_df = version.read(CARS.name).filter(F.col("car_number") == car_number)
    return car_df.join(version.read(PASSPORTS.name), "car_id").drop("feed_id")


def save_train(
    spark: SparkSession,
    books_dir: str,
    train_number: str,
    departure_station: int | None = None,
    departure_date: datetime | None = None,
    arrival_station: int | None = None,
    arrival_date: datetime | None = None,
) -> DataFrame:
    """Upsert a train and return the stored record. Omitted values are set to null."""
    warehouse = existing_warehouse(spark, books_dir)
    departure = {
        "departure_station": departure_station,
        "departure_date": departure_date,
    }
    arrival = {"arrival_station": arrival_station, "arrival_date": arrival_date}
    procedures.upsert_trains(
        warehouse,
        _build_request_df(spark, train_number=train_number, **departure, **arrival),
    )
    return (
        warehouse.read(TRAINS.name)
        .filter(F.col("train_number") == train_number)
        .drop("feed_id")
    )


def couple_car(
    spark: SparkSession,
    books_dir: str,
    train_number: str,
    car_number: int,
    attach_date: datetime,
    detach_date: datetime | None = None,
    shipment_id: int | None = None,
) -> DataFrame:
    """Upsert the coupling between a car and a train, and return all of the train's cars."""
    values = {
        "attach_date": attach_date,
        "detach_date": detach_date,
        "shipment_id": shipment_id,
    }
    request_df = _build_request_df(
        spark, train_number=train_number, car_number=car_number, **values
    )
    procedures.upsert_couplings(existing_warehouse(spark, books_dir), request_df)
    return train_makeup(spark, books_dir, train_number)


def grant_discount(
    spark: SparkSession, books_dir: str, client_id: int, discount: Decimal
) -> DataFrame:
    """Insert a percentage discount (at most one per client) and return it with its generated key."""
    request_df = _build_request_df(spark, client_id=client_id, discount=discount)
    return procedures.grant_discounts(existing_warehouse(spark, books_dir), request_df)


def delete_cars(
    spark: SparkSession, books_dir: str, car_numbers: Sequence[int]
) -> DataFrame:
    """Delete uncoupled cars and their passports, and return the remaining row counts of both tables."""
    warehouse = existing_warehouse(spark, books_dir)
    procedures.delete_cars(warehouse, _keys(spark, "car_number", car_numbers))
    return _get_row_counts(warehouse, CARS, PASSPORTS)


def delete_stations(
    spark: SparkSession,
    books_dir: str,
    station_codes: Sequence[int],
    cascade: bool = False,
) -> DataFrame:
    """Delete stations no train references and return the remaining row counts. Any with stops require ``cascade``."""
    warehouse = existing_warehouse(spark, books_dir)
    procedures.delete_stations(
        warehouse, _keys(spark, "station_code", station_codes), cascade
    )
    return _get_row_counts(warehouse, STATIONS, ROUTES)


def station_usage(
    spark: SparkSession, books_dir: str, railway: int | None = None
) -> DataFrame:
    """Return stations with counts of the stops and trains that reference them, optionally filtered by railway."""
    return database.get_station_usage(_load_current_version(spark, books_dir)).filter(
        equals_or_not_null("railway", railway)
    )


def train_makeup(
    spark: SparkSession, books_dir: str, train_number: str | None = None
) -> DataFrame:
    """Return couplings with their car and passport, optionally filtered by train."""
    return rolling_stock.get_train_composition(
        _load_current_version(spark, books_dir)
    ).filter(equals_or_not_null("train_number", train_number))


def shipment_overview(
    spark: SparkSession, books_dir: str, shipment_id: int | None = None
) -> DataFrame:
    """Return shipments with their clients, tariff and carrier, optionally filtered by ``shipment_id``."""
    return database.build_shipment_overview(
        _load_current_version(spark, books_dir)
    ).filter(equals_or_not_null("shipment_id", shipment_id))


def itineraries(
    spark: SparkSession, books_dir: str, shipment_id: int | None = None
) -> DataFrame:
    """Return the stored route stops, optionally filtered by ``shipment_id``."""
    return freight.build_itineraries(_load_current_version(spark, books_dir)).filter(
        equals_or_not_null("shipment_id", shipment_id)
    )


def audit(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return all key and rule violations in the stored tables. The result is empty for a valid database."""
    version = _load_current_version(spark, books_dir)
    tables = database.DATABASE_TABLES
    return find_constraint_violations(
        {table.name: version.read(table.name) for table in tables}, tables
    )


def _load_current_version(spark: SparkSession, books_dir: str) -> Version:
    version = existing_warehouse(spark, books_dir).current()
    database.require_database(version)
    return version


def _build_request_df(spark: SparkSession, **values: object) -> DataFrame:
    # Pass datetimes as strings to preserve wall-clock time regardless of the Python and session time zones.
    row = [
        str(value) if isinstance(value, datetime) else value
        for value in values.values()
    ]
    return from_rows(spark, [row], {name: _TYPES[name] for name in values})


def _keys(spark: SparkSession, column: str, values: Sequence[int]) -> DataFrame:
    return from_rows(spark, list(zip(values)), {column: _TYPES[column]})


def _get_row_counts(warehouse: Warehouse, *tables: Table) -> DataFrame:
    return warehouse.current().row_counts({table.name: table.name for table in tables})
