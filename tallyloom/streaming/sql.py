"""DuckDB reference queries for the streaming jobs' final output. Surrogate keys are arbitrary, so they are omitted."""

from tallyloom.plans.delivery.sql import PARTITIONED_STATUSES, PAYMENTS
from tallyloom.plans.payroll.sql import VALIDATED_ENTRIES, RATE_STEPS
from tallyloom.plans.rail.sql import VALID_MESSAGES

ENTRY_OUTCOMES = f"WITH {VALIDATED_ENTRIES} SELECT * FROM judged"

RATE_HISTORY = f"WITH RECURSIVE {RATE_STEPS} SELECT * FROM history WHERE step > 0"

BOOKED_PAYMENTS = f"""
WITH {PAYMENTS}
SELECT order_id, payment_no, payment_sum, count(*) OVER (PARTITION BY order_id) AS paid_rows
FROM payments WHERE payment_id IS NULL
"""

CURRENT_STATUSES = """
SELECT DISTINCT ON (order_id) *, coalesce(bool_or(status_id = 2) OVER (PARTITION BY order_id), false) AS is_paid
FROM order_statuses WHERE order_id IS NOT NULL AND status_name IS NOT NULL
ORDER BY status_dt DESC NULLS FIRST, status_id DESC NULLS LAST, status_name
"""

DAILY_LOG_SUMMARY = f"""
WITH {PARTITIONED_STATUSES}
SELECT partition_name, IF(partition_name = 'rejected', NULL, status_dt::DATE) AS log_date,
       count(*) AS row_count, count(DISTINCT order_id) AS orders
FROM filed GROUP BY ALL
"""

CITY_SALES = """
SELECT order_dt::DATE AS order_day, city_name, count(*) AS order_count, sum(final_cost)::DECIMAL(22, 2) AS sales_total
FROM food_orders WHERE city_name IS NOT NULL AND order_dt IS NOT NULL GROUP BY ALL
"""

CURRENT_COUPLINGS = f"""
WITH {VALID_MESSAGES} SELECT train_number, car_number, feed_id, attach_date, detach_date, shipment_id FROM couplings
"""
