"""Load shipments and their routes, and link shipments to the cars that carry them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import parse_day_first_date, parse_day_first_timestamp
from tallyloom.operators.mutations import add_column
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.rail import feed as messages
from tallyloom.plans.rail.tables import ROUTES, SHIPMENTS, STATIONS
from tallyloom.schema import ForeignKey, Table
from tallyloom.session import run_concurrently
from tallyloom.sources.inputs import INPUT_COLUMNS
from tallyloom.sources.loading import (
    enforce_constraints,
    rebuild_with_rejects,
    upsert_into,
)
from tallyloom.sources.warehouse import Transaction, Version, Warehouse

_SHIPMENT_RULES = {
    "bad_shipped_at": "shipped_at_text IS NULL OR shipped_at IS NOT NULL"
}
_STOP_RULES = {
    "bad_date_arrival": "date_arrival_text IS NULL OR date_arrival IS NOT NULL"
}

_ROUTE = {"route": INPUT_COLUMNS["rail_feed"]["route"]}
_ROUTED_SHIPMENTS = Table(SHIPMENTS.name, {**SHIPMENTS.columns, **_ROUTE})

REJECTED_SHIPMENTS = Table(
    "rejected_shipments",
    {
        "shipment_id": "bigint",
        "shipped_at_text": "string",
        "freight": "string",
        **_ROUTE,
        "reason": "string",
    },
)
REJECTED_STOPS = Table(
    "rejected_stops",
    {
        "shipment_id": "bigint",
        "stop_no": "int",
        "station_code": "int",
        "date_arrival_text": "string",
        "reason": "string",
    },
)

CARRYING_COUPLINGS = Table(
    "carrying_couplings",
    {
        "coupling_id": "bigint",
        "train_number": "string",
        "car_number": "bigint",
        "feed_id": "bigint",
        "shipment_id": "bigint",
    },
    primary_key=("coupling_id",),
    natural_key=("train_number", "car_number"),
    serial="coupling_id",
)

_SHIPMENT_LINKS = Table(
    SHIPMENTS.name,
    {"shipment_id": "bigint", "coupling_id": "bigint"},
    primary_key=SHIPMENTS.primary_key,
    foreign_keys=(ForeignKey("coupling_id", CARRYING_COUPLINGS.name, "coupling_id"),),
)


def rebuild_freight(
    txn: Transaction, feed_df: DataFrame, barred: DataFrame | None = None
) -> None:
    """Rebuild stations, shipments and routes from the full feed.

    A shipment is quarantined with its route if its timestamp cannot be parsed or its ``shipment_id`` is in ``barred``
    (rejected waybills). An unparseable stop date quarantines only that stop.
    """
    latest_df = messages.get_latest_shipments(feed_df).withColumnRenamed(
        "shipped_at", "shipped_at_text"
    )
    parsed_df = latest_df.withColumn(
        "shipped_at", parse_day_first_timestamp(F.col("shipped_at_text"))
    )
    rules = _SHIPMENT_RULES
    if barred is not None:
        parsed_df = parsed_df.join(
            barred.selectExpr("shipment_id", "true AS barred"), "shipment_id", "left"
        )
        rules = {**rules, "bad_waybill": "barred IS NULL"}

    def write_shipments_and_stops() -> None:
        valid_df = rebuild_with_rejects(
            txn, _ROUTED_SHIPMENTS, REJECTED_SHIPMENTS, parsed_df, rules
        )
        txn.narrow(SHIPMENTS)
        stops_df = messages.explode_route_stops(valid_df).withColumnRenamed(
            "date_arrival", "date_arrival_text"
        )
        stops_df = stops_df.withColumn(
            "date_arrival", parse_day_first_date(F.col("date_arrival_text"))
        )
        rebuild_with_rejects(txn, ROUTES, REJECTED_STOPS, stops_df, _STOP_RULES)

    stations_df = STATIONS.conform(messages.get_referenced_stations(feed_df))
    run_concurrently(
        txn.spark,
        write_shipments_and_stops,
        lambda: txn.replace(STATIONS.name, stations_df),
    )


def build_itineraries(version: Version) -> DataFrame:
    """Return each stored stop with its shipment. A shipment without stops appears once, with ``stop_no`` 0."""
    joined_df = version.read(SHIPMENTS.name).join(
        version.read(ROUTES.name), "shipment_id", "left"
    )
    return joined_df.selectExpr(
        "shipment_id",
        "coalesce(stop_no, 0) AS stop_no",
        "shipped_at",
        "freight",
        "station_code",
        "date_arrival",
    )


def link_shipments(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Set each stored shipment's ``coupling_id`` to the latest coupling that still references it, if any.

    If the shipments table does not exist, it is initialized with the ID and freight of every shipment in the feed.
    """
    couplings_df = messages.get_latest_couplings(messages.get_valid_messages(feed_df))
    with warehouse.change() as txn:

        def get_or_create_shipments() -> DataFrame:
            if SHIPMENTS.name in txn.tables:
                return txn.read(SHIPMENTS.name)
            return txn.replace(
                SHIPMENTS.name,
                messages.get_latest_shipments(feed_df).select("shipment_id", "freight"),
            )

        shipments_df, keyed_couplings_df = run_concurrently(
            txn.spark,
            get_or_create_shipments,
            lambda: upsert_into(txn, CARRYING_COUPLINGS, couplings_df, "feed_id"),
        )
        txn.replace(SHIPMENTS.name, with_carrier(shipments_df, keyed_couplings_df))
        enforce_constraints(txn, [_SHIPMENT_LINKS])


def with_carrier(shipments_df: DataFrame, couplings_df: DataFrame) -> DataFrame:
    """Add the ``coupling_id`` of each shipment's latest coupling to ``shipments_df``."""
    carriers_df = latest_per_key(
        couplings_df, ["shipment_id"], "feed_id", ["coupling_id"]
    )
    return add_column(shipments_df, "coupling_id", carriers_df, ["shipment_id"])


def get_shipment_carriers(version: Version) -> DataFrame:
    """Return each stored shipment with its linked train and car."""
    couplings_df = version.read(CARRYING_COUPLINGS.name).select(
        "coupling_id", *messages.COUPLING_KEY
    )
    joined_df = version.read(SHIPMENTS.name).join(couplings_df, "coupling_id", "left")
    return joined_df.select("shipment_id", "freight", *messages.COUPLING_KEY)
