"""Derive current state from the feed. Each message couples a car to a train and holds train, car and shipment state.

Messages are ordered by ``feed_id`` and may be duplicated, so each entity's state comes from its latest message.
"""

from pyspark.sql import DataFrame

from tallyloom.operators.checks import filter_invalid_rows, filter_valid_rows
from tallyloom.operators.ranking import latest_per_key
from tallyloom.plans.rail.tables import CAR_TYPE_ROWS, DEFAULT_CAR_TYPE

MESSAGE_RULES = {
    "missing_value": "train_number IS NOT NULL AND car_number IS NOT NULL AND attach_date IS NOT NULL",
    "unknown_car_type": f"car_type IN {tuple(code for code, _ in CAR_TYPE_ROWS)}",
    "detached_too_early": "detach_date > attach_date",
}

TRAIN_VALUES = [
    "departure_station",
    "departure_date",
    "arrival_station",
    "arrival_date",
]
COUPLING_KEY = ["train_number", "car_number"]
COUPLING_VALUES = ["attach_date", "detach_date", "shipment_id"]


def get_valid_messages(feed_df: DataFrame) -> DataFrame:
    """Return the messages that pass validation and may update trains, cars and couplings."""
    return filter_valid_rows(feed_df, MESSAGE_RULES)


def get_invalid_messages(feed_df: DataFrame) -> DataFrame:
    """Return the deduplicated messages that fail validation, each with a ``reason``."""
    return filter_invalid_rows(feed_df, MESSAGE_RULES).distinct()


def get_latest_trains(messages_df: DataFrame) -> DataFrame:
    """Return each train's latest departure and arrival, with the source ``feed_id``."""
    return latest_per_key(
        messages_df, ["train_number"], "feed_id", ["feed_id", *TRAIN_VALUES]
    )


def get_latest_cars(messages_df: DataFrame) -> DataFrame:
    """Return each car's latest type and passport date, with the source ``feed_id``. Null types use the default."""
    cars_df = latest_per_key(
        messages_df, ["car_number"], "feed_id", ["feed_id", "car_type", "date_entry"]
    )
    return cars_df.fillna({"car_type": DEFAULT_CAR_TYPE})


def get_latest_couplings(messages_df: DataFrame) -> DataFrame:
    """Return the latest record for each train and car pair, with the source ``feed_id``."""
    return latest_per_key(
        messages_df, COUPLING_KEY, "feed_id", ["feed_id", *COUPLING_VALUES]
    )


def get_latest_shipments(feed_df: DataFrame) -> DataFrame:
    """Return the latest record per shipment, with dates unparsed. Messages with an invalid coupling are included."""
    non_null_df = feed_df.filter("shipment_id IS NOT NULL")
    return latest_per_key(
        non_null_df, ["shipment_id"], "feed_id", ["shipped_at", "freight", "route"]
    )


def explode_route_stops(shipments_df: DataFrame) -> DataFrame:
    """Explode each route into one row per stop, with a 1-based ``stop_no``."""
    stops_df = shipments_df.selectExpr(
        "shipment_id", "posexplode(route) AS (position, stop)"
    )
    return stops_df.selectExpr(
        "shipment_id",
        "position + 1 AS stop_no",
        "stop.station_code",
        "stop.date_arrival",
    )


def get_referenced_stations(feed_df: DataFrame) -> DataFrame:
    """Return the distinct stations referenced in the feed, deriving ``railway`` as ``station_code // 1000``."""
    codes_expr = "concat(array(departure_station, arrival_station), coalesce(route.station_code, array()))"
    codes_df = (
        feed_df.selectExpr(f"explode({codes_expr}) AS station_code")
        .filter("station_code IS NOT NULL")
        .distinct()
    )
    return codes_df.selectExpr(
        "station_code", "int(floor(station_code / 1000)) AS railway"
    )
