"""Car dealer table definitions: the raw export in ``staging`` and the normalised tables in ``shop``."""

from tallyloom.schema import ForeignKey, Table
from tallyloom.sources.inputs import INPUT_COLUMNS

STAGED_SALES = Table(
    "staging.sales", INPUT_COLUMNS["car_sales_raw"], primary_key=("id",)
)
REJECTED_SALES = Table(
    "staging.rejected",
    {**STAGED_SALES.columns, "reason": "string"},
    primary_key=("id",),
)

COUNTRIES = Table(
    "shop.countries",
    {"country_id": "bigint", "country": "string"},
    primary_key=("country_id",),
    natural_key=("country",),
    serial="country_id",
    rules={"missing_value": "country IS NOT NULL"},
)

BRANDS = Table(
    "shop.brands",
    {"brand_id": "bigint", "brand": "string", "country_id": "bigint"},
    primary_key=("brand_id",),
    natural_key=("brand",),
    serial="brand_id",
    foreign_keys=(ForeignKey("country_id", COUNTRIES.name, "country_id"),),
    rules={"missing_value": "brand IS NOT NULL"},
)

CARS = Table(
    "shop.cars",
    {
        "car_id": "bigint",
        "brand_id": "bigint",
        "model": "string",
        "gasoline_consumption": "decimal(3,1)",
    },
    primary_key=("car_id",),
    natural_key=("brand_id", "model"),
    serial="car_id",
    foreign_keys=(ForeignKey("brand_id", BRANDS.name, "brand_id"),),
    rules={"missing_value": "brand_id IS NOT NULL AND model IS NOT NULL"},
)

CUSTOMERS = Table(
    "shop.customers",
    {"customer_id": "bigint", "person_name": "string", "phone": "string"},
    primary_key=("customer_id",),
    natural_key=("person_name", "phone"),
    serial="customer_id",
    rules={"missing_value": "person_name IS NOT NULL AND phone IS NOT NULL"},
)

DISCOUNTS = Table(
    "shop.discounts",
    {"discount_id": "bigint", "customer_id": "bigint", "discount": "decimal(5,2)"},
    primary_key=("discount_id",),
    natural_key=("customer_id",),
    serial="discount_id",
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS.name, "customer_id"),),
    rules={
        "missing_value": "customer_id IS NOT NULL AND discount IS NOT NULL",
        "discount_range": "discount BETWEEN 0 AND 100",
    },
    defaults={"discount": "0"},
)

ORDERS = Table(
    "shop.orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "car_id": "bigint",
        "color": "string",
        "sale_date": "date",
        "price": "decimal(19,12)",
    },
    primary_key=("order_id",),
    serial="order_id",
    foreign_keys=(
        ForeignKey("customer_id", CUSTOMERS.name, "customer_id"),
        ForeignKey("car_id", CARS.name, "car_id"),
    ),
    rules={
        "missing_value": "customer_id IS NOT NULL AND car_id IS NOT NULL AND color IS NOT NULL"
        " AND sale_date IS NOT NULL AND price IS NOT NULL",
        "negative_price": "price >= 0",
    },
    defaults={"sale_date": "current_date()"},
)

SHOP_TABLES = (COUNTRIES, BRANDS, CARS, CUSTOMERS, DISCOUNTS, ORDERS)

MODEL_RANGE = "shop.model_range"
"""A stored view of every car with its brand and, if it has one, the brand's country."""
