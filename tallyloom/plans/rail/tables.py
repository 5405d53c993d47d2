"""Table schemas, constraints and seed data for the rail warehouse."""

from dataclasses import replace

from tallyloom.schema import ForeignKey, Table

# Car type codes and names: wagon, locomotive, open wagon, refrigerator car and service car.
CAR_TYPE_ROWS = [
    (1, "вагон"),
    (2, "локомотив"),
    (3, "полувагон"),
    (4, "рефрижератор"),
    (5, "технический"),
]
DEFAULT_CAR_TYPE = 1

# Delivery speeds and their tariff coefficients: freight train, passenger train and express.
SPEED_ROWS = [(1, "Грузовая", "1.0"), (2, "Пассажирская", "1.6"), (3, "Большая", "2.1")]

SPEEDS = Table(
    "speeds",
    {"speed_id": "int", "speed_type": "string", "coeff": "decimal(2,1)"},
    primary_key=("speed_id",),
)

CLIENTS = Table(
    "clients",
    {"client_id": "bigint", "client_name": "string", "phone": "string"},
    primary_key=("client_id",),
)

DISCOUNTS = Table(
    "discounts",
    {"discount_id": "bigint", "client_id": "bigint", "discount": "decimal(5,2)"},
    primary_key=("discount_id",),
    natural_key=("client_id",),
    foreign_keys=(ForeignKey("client_id", CLIENTS.name, "client_id"),),
)

WAYBILLS = Table(
    "waybills",
    {
        "shipment_id": "bigint",
        "waybill_id": "bigint",
        "sender_id": "bigint",
        "receiver_id": "bigint",
        "speed_id": "int",
    },
    primary_key=("shipment_id",),
    foreign_keys=(
        ForeignKey("sender_id", CLIENTS.name, "client_id"),
        ForeignKey("receiver_id", CLIENTS.name, "client_id"),
        ForeignKey("speed_id", SPEEDS.name, "speed_id"),
    ),
)
"""The sender, receiver and delivery speed of each shipment."""

STATIONS = Table(
    "stations", {"station_code": "int", "railway": "int"}, primary_key=("station_code",)
)

SHIPMENTS = Table(
    "shipments",
    {"shipment_id": "bigint", "shipped_at": "timestamp_ntz", "freight": "string"},
    primary_key=("shipment_id",),
)

STOP_STATION_FK = ForeignKey(
    "station_code", STATIONS.name, "station_code", on_delete="cascade"
)

ROUTES = Table(
    "routes",
    {
        "shipment_id": "bigint",
        "stop_no": "int",
        "station_code": "int",
        "date_arrival": "date",
    },
    primary_key=("shipment_id", "stop_no"),
    foreign_keys=(
        ForeignKey("shipment_id", SHIPMENTS.name, "shipment_id"),
        STOP_STATION_FK,
    ),
)

CAR_TYPES = Table(
    "car_types",
    {"car_type": "smallint", "car_type_name": "string"},
    primary_key=("car_type",),
)

CARS = Table(
    "cars",
    {
        "car_id": "bigint",
        "car_number": "bigint",
        "car_type": "smallint",
        "feed_id": "bigint",
    },
    primary_key=("car_id",),
    natural_key=("car_number",),
    serial="car_id",
    foreign_keys=(ForeignKey("car_type", CAR_TYPES.name, "car_type"),),
    rules={"missing_value": "car_number IS NOT NULL AND car_type IS NOT NULL"},
    defaults={"car_type": str(DEFAULT_CAR_TYPE)},
)

PASSPORTS = Table(
    "passports",
    {
        "passport_id": "bigint",
        "car_id": "bigint",
        "date_entry": "date",
        "feed_id": "bigint",
    },
    primary_key=("passport_id",),
    natural_key=("car_id",),
    serial="passport_id",
    foreign_keys=(ForeignKey("car_id", CARS.name, "car_id", on_delete="cascade"),),
    rules={"missing_value": "car_id IS NOT NULL"},
)

TRAINS = Table(
    "trains",
    {
        "train_id": "bigint",
        "train_number": "string",
        "departure_station": "int",
        "departure_date": "timestamp_ntz",
        "arrival_station": "int",
        "arrival_date": "timestamp_ntz",
        "feed_id": "bigint",
    },
    primary_key=("train_id",),
    natural_key=("train_number",),
    serial="train_id",
    rules={"missing_value": "train_number IS NOT NULL"},
)

COUPLINGS = Table(
    "couplings",
    {
        "coupling_id": "bigint",
        "train_id": "bigint",
        "car_id": "bigint",
        "attach_date": "timestamp_ntz",
        "detach_date": "timestamp_ntz",
        "shipment_id": "bigint",
        "feed_id": "bigint",
    },
    primary_key=("coupling_id",),
    natural_key=("train_id", "car_id"),
    serial="coupling_id",
    foreign_keys=(
        ForeignKey("train_id", TRAINS.name, "train_id"),
        ForeignKey("car_id", CARS.name, "car_id"),
    ),
    rules={
        "missing_value": "train_id IS NOT NULL AND car_id IS NOT NULL AND attach_date IS NOT NULL",
        "detached_too_early": "detach_date > attach_date",
    },
)

CLIENT_TABLES = (SPEEDS, CLIENTS, DISCOUNTS, WAYBILLS)
FREIGHT_TABLES = (STATIONS, SHIPMENTS, ROUTES)
ROLLING_STOCK_TABLES = (CAR_TYPES, CARS, PASSPORTS, TRAINS, COUPLINGS)

STATION_TABLES = (STATIONS, replace(ROUTES, foreign_keys=(STOP_STATION_FK,)))
"""The subset of the freight schema affected by deleting a station."""
