"""Warehouse table definitions for the cafe chain."""

from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import INPUT_COLUMNS

# The restaurant types, in their declared order.
CAFE_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")

RESTAURANTS = Table(
    "restaurants",
    {
        "restaurant_uuid": "string",
        "cafe_name": "string",
        "cafe_type": "string",
        "location": "struct<lon:double,lat:double>",
        "menu": "string",
    },
    primary_key=("restaurant_uuid",),
    rules={
        "missing_value": "cafe_name IS NOT NULL AND cafe_type IS NOT NULL"
        " AND location IS NOT NULL AND menu IS NOT NULL",
        "unknown_type": f"cafe_type IN {CAFE_TYPES}",
    },
)

MANAGERS = Table(
    "managers",
    {"manager_uuid": "string", "manager": "string", "manager_phone": "string"},
    primary_key=("manager_uuid",),
    rules={"missing_value": "manager IS NOT NULL AND manager_phone IS NOT NULL"},
)

_RESTAURANT_FK = ForeignKey("restaurant_uuid", RESTAURANTS.name, "restaurant_uuid")

LINKS = Table(
    "links",
    {
        "restaurant_uuid": "string",
        "manager_uuid": "string",
        "shift_start_at": "date",
        "shift_end_at": "date",
    },
    primary_key=("restaurant_uuid", "manager_uuid"),
    foreign_keys=(
        _RESTAURANT_FK,
        ForeignKey("manager_uuid", MANAGERS.name, "manager_uuid"),
    ),
    rules={"shift_ends_too_early": "shift_end_at > shift_start_at"},
    defaults={"shift_start_at": "NULL", "shift_end_at": "NULL"},
)

DAILY_SALES = Table(
    "daily_sales",
    {"sale_date": "date", "restaurant_uuid": "string", "avg_check": "decimal(6,2)"},
    primary_key=("sale_date", "restaurant_uuid"),
    foreign_keys=(_RESTAURANT_FK,),
    rules={"negative_check": "avg_check >= 0"},
)

CAFE_TABLES = (RESTAURANTS, MANAGERS, LINKS, DAILY_SALES)

DISTRICTS = Table("districts", INPUT_COLUMNS["cafe_districts"])

LINKS_BY_NAME = "links_by_name"
"""Restaurant-manager links with their shift dates, deduplicated across restaurants with the same name."""
