"""DuckDB reference queries for the delivery jobs. Generated keys are omitted where their values are unspecified."""

from tallyloom.plans.sql import exact_quotient_sql, strict_timestamp_sql


def _parse_iso_time_sql(expr: str) -> str:
    return f"coalesce({strict_timestamp_sql(expr, '%Y-%m-%d')}, {strict_timestamp_sql(expr, '%Y-%m-%d %H:%M:%S')})"


TYPED_USERS = f"""
trimmed AS (SELECT trim(COLUMNS(*), ' '), food_users AS raw FROM food_users),
users AS (
    SELECT IF(regexp_full_match(user_id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}'),
              lower(user_id), NULL) AS user_id,
           first_name[:100] AS first_name, last_name[:100] AS last_name,
           IF(regexp_full_match(city_id, '[+-]?[0-9]+'), try_cast(city_id AS INT), NULL) AS city_id,
           IF(gender IN ('male', 'female'), gender, NULL) AS gender,
           {_parse_iso_time_sql("birth_date")} AS birth_date, {_parse_iso_time_sql("registration_date")} AS registration_date, raw
    FROM trimmed
)"""

PRICES = "prices AS (SELECT * EXCLUDE (prices), unnest(prices, recursive := true) FROM dishes)"

LINES = "lines AS (SELECT * EXCLUDE (order_items), unnest(order_items, recursive := true) FROM food_orders)"

PAYMENTS = """
payments AS (
    SELECT order_id, city_id, generate_subscripts(payments, 1)::INT AS payment_no, unnest(payments, recursive := true)
    FROM food_orders
)"""

PARTITIONED_STATUSES = """
filed AS (
    SELECT *, IF(year(status_dt) = 2024, '2024_q' || quarter(status_dt), 'rejected') AS partition_name
    FROM order_statuses
)"""

_UNPAID_STATUSES = """
food_orders LEFT JOIN (
    SELECT order_id, true AS unpaid FROM order_statuses
    ANTI JOIN (SELECT order_id FROM order_statuses WHERE status_id = 2) USING (order_id)
) USING (order_id)"""

_CHECKED_COLUMNS = ("user_id", "city_id", "gender", "birth_date", "registration_date")
_FAILED_NAMES = ", ".join(
    f"IF({name} IS NULL AND raw.{name} IS NOT NULL, '{name}', NULL)"
    for name in _CHECKED_COLUMNS
)

RETYPED_USERS = f"WITH {TYPED_USERS} SELECT * EXCLUDE (raw), concat_ws(',', {_FAILED_NAMES}) AS bad_columns FROM users"

USERS_BY_SURNAME = f"""
WITH {TYPED_USERS}
SELECT row_number() OVER (ORDER BY user_id DESC NULLS FIRST, first_name NULLS LAST) AS place, user_id, first_name
FROM users WHERE last_name IN ('БРИЛЖЕНОВА', 'ДРУШАРОВА', 'КЛЕНФИЛОВА', 'ЖАРДРИНОВА', 'ФЕНБРУЗОВА')
"""

BIRTHDAY_USERS = f"""
WITH {TYPED_USERS}
SELECT * EXCLUDE (birth_date, registration_date, raw) FROM users
WHERE city_id IS NOT NULL AND month(birth_date) = 12 AND day(birth_date) = 31
"""

USERS_BORN_NEAR = f"""
WITH {TYPED_USERS}
SELECT user_id, city_id, (DATE '2000-01-01' - birth_date::DATE)::INT AS day_diff FROM users
WHERE city_id IS NOT NULL AND abs(day_diff) <= 3
"""

BIRTHDAYS_NEAR = f"""
WITH {TYPED_USERS}
SELECT user_id, city_id, days::INT AS days_until
FROM users JOIN range(-3, 4) near(days)
    ON strftime(DATE '2024-12-30' + days::INT, '%m%d') = strftime(birth_date, '%m%d')
WHERE city_id IS NOT NULL
"""

RENUMBERED_ORDERS = """
SELECT o.order_id AS old_order_id, row_number() OVER (ORDER BY o.order_id) AS order_id, order_dt, final_cost,
       (SELECT count(*) FROM order_statuses s WHERE s.order_id = o.order_id) AS status_rows
FROM food_orders o
"""

BOOKED_PAYMENTS = f"""
WITH {PAYMENTS}
SELECT order_id, payment_no, payment_sum, 2 AS status_id, TIMESTAMP '2025-01-15' AS status_dt,
       count(*) OVER (PARTITION BY order_id)
           + (SELECT count(*) FROM order_statuses s WHERE s.order_id = p.order_id AND s.status_id = 2) AS paid_rows
FROM payments p WHERE payment_id IS NULL
"""

FIRST_BATCH_PAYMENTS = f"""
WITH {PAYMENTS},
judged AS (
    SELECT *, CASE WHEN payment_id IS NULL THEN 'booked'
                   WHEN row_number() OVER (PARTITION BY payment_id ORDER BY order_id, payment_no) = 1 THEN 'kept'
                   ELSE 'renumbered' END AS outcome
    FROM payments
)
SELECT order_id, payment_no, 1 AS delivery, payment_id AS source_payment_id,
       IF(outcome = 'kept', payment_id, greatest(max(payment_id) OVER (), 0)
           + row_number() OVER (PARTITION BY outcome = 'kept' ORDER BY order_id, payment_no)) AS payment_id,
       payment_sum, outcome,
       count(*) FILTER (outcome = 'booked') OVER (PARTITION BY order_id)
           + (SELECT count(*) FROM order_statuses s WHERE s.order_id = j.order_id AND s.status_id = 2) AS paid_rows
FROM judged j
"""

PARTITION_SUMMARY = f"""
WITH {PARTITIONED_STATUSES}
SELECT partition_name, count(*) AS row_count, count(DISTINCT order_id) AS orders,
       min(status_dt) AS first_dt, max(status_dt) AS last_dt
FROM filed GROUP BY 1
"""

_TASTE_SHARES = ", ".join(
    f"{exact_quotient_sql(f'100 * sum(d.{taste})', 'sum(d.spicy) + sum(d.fish) + sum(d.meat)', 5)} AS {taste}"
    for taste in ("spicy", "fish", "meat")
)

TASTE_BY_AGE = f"""
WITH {TYPED_USERS}, {LINES},
aged AS (
    SELECT user_id, coalesce(
        list_min([band FOR band IN [20, 30, 40] IF birth_date::DATE > make_date(2024 - band, 12, 15)]), 100) AS age_band
    FROM users
)
SELECT age_band, {_TASTE_SHARES}
FROM lines JOIN aged USING (user_id) JOIN dishes d ON object_id = item WHERE order_dt < '2024-12-15' GROUP BY 1
"""

LATEST_STATUS = """
SELECT DISTINCT ON (order_id) order_id, user_id, order_dt, final_cost, status_name
FROM food_orders JOIN order_statuses USING (order_id) WHERE status_name IS NOT NULL
ORDER BY status_dt DESC NULLS FIRST, status_id DESC NULLS LAST, status_name
"""

STATUSES_AT_LATEST_TIME = """
SELECT order_id, user_id, order_dt, final_cost, status_name FROM food_orders JOIN order_statuses USING (order_id)
QUALIFY status_dt = max(status_dt) OVER (PARTITION BY order_id) AND status_name IS NOT NULL
"""

ORDER_STATES = f"""
SELECT order_id, user_id, city_id, order_dt, final_cost, coalesce(status_rows, 0) AS status_rows, status_name,
       coalesce(latest_rows, 0) AS latest_rows, coalesce(paid_rows = 0, false) AS unpaid
FROM food_orders
LEFT JOIN (SELECT order_id, status_name FROM ({LATEST_STATUS})) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS latest_rows FROM ({STATUSES_AT_LATEST_TIME}) GROUP BY 1) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS status_rows, count(*) FILTER (status_id = 2) AS paid_rows
    FROM order_statuses GROUP BY 1
) USING (order_id)
"""

UNPAID_ORDERS = f"""
SELECT city_id, count(DISTINCT order_id) FILTER (unpaid) AS unpaid_orders FROM {_UNPAID_STATUSES}
WHERE city_id IS NOT NULL GROUP BY 1
"""

UNPAID_STATUS_ROWS = f"""
SELECT city_id, count(unpaid) AS status_rows FROM {_UNPAID_STATUSES} WHERE city_id IS NOT NULL GROUP BY 1
"""

PAYMENT_RANGES = """
SELECT city_id, max(list_max(booked)) AS max_payment, min(list_min(booked)) AS min_payment
FROM (SELECT city_id, [p.payment_sum FOR p IN payments IF p.payment_id IS NOT NULL] AS booked FROM food_orders)
WHERE city_id IS NOT NULL GROUP BY 1
"""

DAILY_CITY_RANKS = """
SELECT *, (row_number() OVER (PARTITION BY order_day ORDER BY sales_total DESC NULLS FIRST, city_name))::INT AS place
FROM (
    SELECT order_dt::DATE AS order_day, city_name, sum(final_cost)::DECIMAL(22, 2) AS sales_total
    FROM food_orders GROUP BY ALL
)
WHERE order_day IS NOT NULL AND city_name IS NOT NULL
"""

CITY_RANKS = """
SELECT TIMESTAMP '2024-01-01' AS period_start, city_name, sum(final_cost)::DECIMAL(22, 2) AS sales_total,
       (row_number() OVER (ORDER BY sales_total DESC NULLS FIRST, city_name))::INT AS place
FROM food_orders WHERE year(order_dt) = 2024 AND city_name IS NOT NULL GROUP BY city_name
"""

ORDER_COUNTS = "SELECT user_id, count(*) AS order_count FROM food_orders WHERE user_id IS NOT NULL GROUP BY 1"

ORDER_TIME = "SELECT order_id, order_dt FROM food_orders WHERE order_id = 153"

ORDERS_AFTER_MIDNIGHT = (
    "SELECT order_id, order_dt FROM food_orders WHERE order_dt > TIMESTAMP '2024-12-15'"
)

MEAN_DISH_PRICES = f"""
WITH {PRICES}
SELECT rest_id, avg(price) AS avg_price FROM prices
WHERE rest_id IS NOT NULL AND DATE '2024-12-15' BETWEEN date_begin::DATE AND coalesce(date_end::DATE, 'infinity')
GROUP BY 1
"""

EXPENSIVE_SHARE = f"""
WITH {PRICES}
SELECT count(*) AS current_prices, count(*) FILTER (price > 1000) AS expensive_prices,
       expensive_prices / nullif(current_prices, 0) AS share
FROM prices WHERE date_end IS NULL
"""

CATEGORY_PRICES = f"""
WITH {PRICES}
SELECT unnest(['average price with fish', 'average price with meat', 'average price of spicy food']) AS category,
       unnest([avg(price) FILTER (fish = 1), avg(price) FILTER (meat = 1), avg(price) FILTER (spicy = 1)]) AS avg_price
FROM prices WHERE date_end IS NULL
"""

DISHES_BY_PREFIX = (
    "SELECT object_id, dish_name FROM dishes WHERE starts_with(dish_name, 'salat')"
)

CITY_PARTNERS = """
SELECT DISTINCT city_name, rest_id AS partner_id, chain_name AS partner_name FROM dishes
WHERE partner_type = 'Пекарня' AND rest_id IS NOT NULL AND city_name IS NOT NULL
"""

BEST_SELLERS = f"""
WITH {LINES},
best AS (SELECT item, sum(quantity) AS sold FROM lines GROUP BY 1 QUALIFY sold * count(*) OVER () > sum(sold) OVER ())
SELECT dish_name, sum(sold)::BIGINT AS orders_quantity FROM best JOIN dishes ON object_id = item GROUP BY 1
"""

ORDERS_AT_LIST_PRICE = f"""
WITH {LINES}, {PRICES},
priced AS (
    SELECT order_id, true AS is_line, quantity * (
        SELECT arg_max(price, (date_begin, price)) FROM prices
        WHERE object_id = item AND price IS NOT NULL
          AND order_dt::DATE BETWEEN date_begin::DATE AND coalesce(date_end::DATE, 'infinity')
    ) AS cost
    FROM lines
)
SELECT order_id, count(is_line) AS line_count, line_count - count(cost) AS unpriced_lines,
       coalesce(sum(cost), 0)::DECIMAL(22, 2) AS list_cost,
       IF(unpriced_lines = 0, total_cost - list_cost, NULL)::DECIMAL(22, 2) AS difference
FROM food_orders LEFT JOIN priced USING (order_id) GROUP BY order_id, total_cost
"""

VISITOR_TIMELINES = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS step, event_type, ts
FROM events WHERE user_id IS NOT NULL
"""

VISITOR_LOOKUP = "SELECT user_id, event_type, ts FROM events WHERE user_id = 1"

LOGS_ON_DAY = "SELECT * FROM events WHERE ts::DATE = '2024-01-15'"

LOGS_AFTER_DAY = "SELECT * FROM events WHERE ts::DATE > '2024-01-15'"

MIGRATED_ORDERS = """
WITH accounts AS (
    SELECT lower(trim(user_id, ' ')) AS user_id, count(*) AS user_rows FROM food_users
    WHERE regexp_full_match(trim(user_id, ' '), '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') GROUP BY 1
),
logged AS (
    SELECT order_id, count(*) AS statuses, count(*) FILTER (year(status_dt) = 2024) AS in_year
    FROM order_statuses GROUP BY 1
),
paid AS (
    SELECT order_id, count(*) AS payment_count, count(payment.payment_id) AS booked, sum(payment.payment_sum) AS total
    FROM (SELECT order_id, unnest(payments) AS payment FROM food_orders) GROUP BY 1
)
SELECT order_id AS old_order_id, row_number() OVER (ORDER BY order_id) AS order_id, coalesce(user_rows, 0) AS user_rows,
       coalesce(len(order_items), 0) AS line_count, coalesce(payment_count, 0) AS payment_count,
       total::DECIMAL(22, 2) AS paid_total,
       coalesce(in_year, 0) + coalesce(payment_count - booked, 0) AS logged_statuses,
       coalesce(statuses - in_year, 0) AS rejected_statuses
FROM food_orders LEFT JOIN accounts USING (user_id) LEFT JOIN logged USING (order_id) LEFT JOIN paid USING (order_id)
"""

FIRST_APPENDED_ORDERS = """
SELECT order_id AS source_order_id, row_number() OVER (ORDER BY order_dt NULLS FIRST, order_id) AS order_id,
       true AS appended, order_dt, discount, final_cost
FROM food_orders
"""
