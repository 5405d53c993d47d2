"""DuckDB SQL equivalents of the car sales jobs. Surrogate keys are omitted because their values are unspecified."""

from tallyloom.plans.sql import exact_quotient_sql

CHECKED_SALES = """
parts AS (
    SELECT *, coalesce(regexp_matches(auto, '^[^ ,]* [^,]*,'), false) AS well_formed,
           regexp_extract(auto, '(?s)^([^ ,]*) ([^,]*),.?(.*)$', ['brand', 'model', 'color']) AS part
    FROM car_sales_raw
),
checked AS (
    SELECT * EXCLUDE (part), part.brand, part.model, part.color, list_filter([
        IF(NOT well_formed, 'auto_format', NULL),
        IF(sale_date IS NULL OR person_name IS NULL OR phone IS NULL OR price IS NULL, 'missing_value', NULL),
        IF(price < 0, 'negative_price', NULL),
        IF(discount < 0 OR discount > 100, 'discount_range', NULL),
        IF(length(phone) > 30 OR length(person_name) > 200 OR length(brand_origin) > 100
           OR length(part.color) > 50 OR length(part.brand) > 100 OR length(part.model) > 100, 'too_long', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM parts
),
valid AS (SELECT * REPLACE (coalesce(discount, 0) AS discount) FROM checked WHERE len(broken) = 0),
car_orders AS (SELECT DISTINCT person_name, phone, brand, model, color, sale_date, price FROM valid),
brands AS (SELECT DISTINCT ON (brand) brand, brand_origin AS country FROM valid ORDER BY id),
cars AS (SELECT DISTINCT ON (brand, model) brand, model, gasoline_consumption FROM valid ORDER BY id),
buyers AS (SELECT DISTINCT ON (person_name, phone) person_name, phone, discount FROM valid ORDER BY id)"""

RULE_VIOLATIONS = (
    f"WITH {CHECKED_SALES} SELECT id, unnest(broken) AS rule_name FROM checked"
)

ORDER_DETAILS = f"""
WITH {CHECKED_SALES}
SELECT o.*, country, gasoline_consumption, discount::DECIMAL(5, 2) AS discount
FROM car_orders o JOIN brands USING (brand) JOIN cars USING (brand, model) JOIN buyers USING (person_name, phone)
"""

SHOP_ROW_COUNTS = f"""
WITH {CHECKED_SALES}
SELECT 'staging' AS table_name, count(*) AS row_count FROM checked
UNION ALL SELECT 'rejected', count(*) FROM checked WHERE len(broken) > 0
UNION ALL SELECT 'orders', count(*) FROM car_orders
UNION ALL SELECT 'countries', count(DISTINCT brand_origin) FROM valid
UNION ALL SELECT 'brands', count(*) FROM brands
UNION ALL SELECT 'cars', count(*) FROM cars
UNION ALL SELECT 'customers', count(*) FROM buyers
UNION ALL SELECT 'discounts', count(*) FROM buyers
"""

LOOKUP_CONFLICTS = f"""
WITH {CHECKED_SALES},
claims AS (
    SELECT 'brand_country' AS lookup, brand AS key_1, '' AS key_2, brand_origin AS claim, id FROM valid
    UNION ALL SELECT 'car_consumption', brand, model, gasoline_consumption::VARCHAR, id FROM valid
    UNION ALL SELECT 'customer_discount', person_name, phone, discount::VARCHAR, id FROM valid
)
SELECT lookup, key_1, key_2, count(DISTINCT [claim]) AS value_count, count(*) AS sale_count, min(id) AS first_id
FROM claims GROUP BY ALL HAVING value_count > 1
"""

NULL_CONSUMPTION_SHARE = f"""
WITH {CHECKED_SALES},
counted AS (SELECT count(*) AS cars, count(*) - count(gasoline_consumption) AS null_cars FROM cars)
SELECT *, {exact_quotient_sql("100 * null_cars", "cars", 5)} AS null_pct FROM counted
"""

_MEAN_PRICE = exact_quotient_sql("sum(price)", "count(*)", 12)

BRAND_YEAR_PRICES = f"""
WITH {CHECKED_SALES}
SELECT brand, year(sale_date)::INT AS sale_year, {_MEAN_PRICE} AS price_avg FROM car_orders GROUP BY 1, 2
"""

MONTH_PRICES = f"""
WITH {CHECKED_SALES}
SELECT year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month, {_MEAN_PRICE} AS price_avg
FROM car_orders GROUP BY 1, 2
"""

PURCHASE_LISTS = f"""
WITH {CHECKED_SALES}
SELECT person_name, array_to_string(list_sort(list(concat_ws(' ', brand, model))), ', ') AS cars
FROM car_orders GROUP BY 1
"""

COUNTRY_PRICE_RANGES = f"""
WITH {CHECKED_SALES},
listed AS (
    SELECT country, {exact_quotient_sql("price * 100", "100 - discount", 14)} AS list_price
    FROM car_orders JOIN brands USING (brand) JOIN buyers USING (person_name, phone)
    WHERE country IS NOT NULL AND discount < 100
)
SELECT country, max(list_price) AS price_max, min(list_price) AS price_min FROM listed GROUP BY 1
"""

NAMES_WITH_PHONE_PREFIX = f"""
WITH {CHECKED_SALES}
SELECT count(DISTINCT person_name) AS customers FROM valid WHERE starts_with(phone, '+1')
"""
