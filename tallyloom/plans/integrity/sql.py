"""DuckDB SQL reference queries for the integrity jobs."""

DUPLICATE_KEYS = """
SELECT 'cafe_reports' AS table_name, cafe_name AS key_1, report_date::VARCHAR AS key_2,
       IF(key_1 IS NULL OR key_2 IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM cafe_reports GROUP BY cafe_name, report_date HAVING row_count > 1 OR problem = 'null_key'
UNION ALL
SELECT 'cafe_menus', cafe_name, NULL, 'duplicate', count(*) FROM cafe_menus
GROUP BY cafe_name HAVING count(cafe_name) > 1
UNION ALL
SELECT 'rail_feed', train_number, car_number::VARCHAR, 'duplicate', count(*) FROM rail_feed
WHERE train_number IS NOT NULL AND car_number IS NOT NULL GROUP BY train_number, car_number HAVING count(*) > 1
"""

MISSING_PARENTS = """
WITH dangling(reference_name, missing_value) AS (
    SELECT 'work_logs.employee_id', employee_id FROM work_logs ANTI JOIN employees ON id = employee_id
    UNION ALL SELECT 'work_logs.project_id', project_id FROM work_logs ANTI JOIN projects ON id = project_id
    UNION ALL SELECT 'order_statuses.order_id', order_id::VARCHAR FROM order_statuses
              ANTI JOIN food_orders USING (order_id)
    UNION ALL SELECT 'order_items.item', line.item FROM (SELECT unnest(order_items) AS line FROM food_orders)
              ANTI JOIN dishes ON object_id = line.item
)
SELECT *, count(*) AS row_count FROM dangling WHERE missing_value IS NOT NULL GROUP BY ALL
"""

ROWS_AFTER_DELETING_DEBTORS = """
WITH lost_orders AS (SELECT o_orderkey FROM orders JOIN customer ON c_custkey = o_custkey WHERE c_acctbal < 0),
kept(table_name, row_key) AS (
    SELECT 'customer', c_custkey FROM customer WHERE NOT coalesce(c_acctbal < 0, false)
    UNION ALL SELECT 'orders', o_orderkey FROM orders ANTI JOIN lost_orders USING (o_orderkey)
    UNION ALL SELECT 'lineitem', l_orderkey FROM lineitem ANTI JOIN lost_orders ON o_orderkey = l_orderkey
)
SELECT *, count(*) AS row_count FROM kept GROUP BY ALL
"""
