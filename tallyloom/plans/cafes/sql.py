"""DuckDB reference queries for the cafe jobs. Surrogate keys are omitted because their values are unspecified."""

from tallyloom.plans.sql import exact_quotient_sql

CAFE_ENTITIES = """
menus AS (
    SELECT cafe_name, max(menu) AS menu FROM cafe_menus WHERE cafe_name IS NOT NULL AND menu IS NOT NULL GROUP BY 1
),
restaurants AS (
    SELECT DISTINCT cafe_name, cafe_type, longitude, latitude FROM cafe_reports SEMI JOIN menus USING (cafe_name)
    WHERE length(cafe_name) <= 50 AND cafe_type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
      AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
managers AS (
    SELECT DISTINCT manager, manager_phone FROM cafe_reports
    WHERE length(manager) <= 200 AND length(manager_phone) <= 50
),
links AS (
    SELECT cafe_name, manager, m.manager_phone, min(report_date) AS first_day, max(report_date) AS last_day
    FROM cafe_reports JOIN managers m USING (manager) SEMI JOIN restaurants USING (cafe_name) GROUP BY ALL
),
sales AS (
    SELECT cafe_name, report_date, max(avg_check) AS avg_check FROM cafe_reports
    WHERE report_date IS NOT NULL AND coalesce(avg_check, 0) >= 0 GROUP BY ALL
)"""

MENU_ENTRIES = """
sections AS (
    SELECT DISTINCT ON (cafe_name, e.key) cafe_name, e.key AS section, e.value AS dishes, e.type
    FROM (SELECT cafe_name, try_cast(menu AS JSON) AS menu FROM menus) m,
         json_each(IF(json_type(m.menu) = 'OBJECT', m.menu, '{}')) e
    ORDER BY e.id DESC
),
entries AS (
    SELECT DISTINCT ON (cafe_name, section, e.key) cafe_name, section, e.key AS dish,
           IF(e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), e.value::VARCHAR, NULL) AS price
    FROM sections s, json_each(IF(s.type = 'OBJECT', s.dishes, '{}')) e
    ORDER BY e.id DESC
)"""

# Brute-force point-in-polygon test: check every restaurant against every edge of every district.
CONTAINMENT = """
areas AS (
    SELECT row_number() OVER () AS area, * FROM cafe_districts
    WHERE district_name IS NOT NULL AND NOT contains(to_json(district_geom)::VARCHAR, 'null')
),
polygons AS (
    SELECT area, district_name, generate_subscripts(district_geom, 1) AS part, unnest(district_geom) AS rings FROM areas
),
rings AS (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring, unnest(rings) AS corners FROM polygons),
edges AS (SELECT * EXCLUDE (corners), unnest(corners[:-2]) AS a, unnest(corners[2:]) AS b FROM rings),
sides AS (
    SELECT *, (b.lon - a.lon) * (latitude - a.lat) - (b.lat - a.lat) * (longitude - a.lon) AS side
    FROM restaurants JOIN edges ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
),
ring_verdicts AS (
    SELECT cafe_name, cafe_type, longitude, latitude, area, district_name, part, ring,
           bool_or(side = 0 AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) AS on_border,
           count_if((a.lat > latitude) != (b.lat > latitude) AND side * (b.lat - a.lat) > 0) % 2 = 1 AS around
    FROM sides GROUP BY ALL
),
inside AS (
    SELECT DISTINCT cafe_name, cafe_type, longitude, latitude, area, district_name FROM ring_verdicts
    GROUP BY cafe_name, cafe_type, longitude, latitude, area, district_name, part
    HAVING NOT bool_or(on_border) AND bool_or(around AND ring = 1) AND NOT bool_or(around AND ring > 1)
)"""

_MEAN_CHECK = exact_quotient_sql("sum(avg_check)", "count(avg_check)", 8)

RESTAURANT_PROFILES = f"""
WITH {CAFE_ENTITIES}
SELECT r.*, menu,
       (SELECT count(*) FROM links l WHERE l.cafe_name = r.cafe_name) AS managers,
       (SELECT count(*) FROM sales s WHERE s.cafe_name = r.cafe_name) AS sale_days,
       (SELECT sum(avg_check)::DECIMAL(18, 2) FROM sales s WHERE s.cafe_name = r.cafe_name) AS check_total
FROM restaurants r JOIN menus USING (cafe_name)
"""

CAFE_ROW_COUNTS = f"""
WITH {CAFE_ENTITIES}
SELECT 'restaurants' AS table_name, count(*) AS row_count FROM restaurants
UNION ALL SELECT 'managers', count(*) FROM managers
UNION ALL SELECT 'links', count(*) FROM links JOIN restaurants USING (cafe_name)
UNION ALL SELECT 'daily_sales', count(*) FROM sales JOIN restaurants USING (cafe_name)
"""

WORK_DATES = f"""
WITH {CAFE_ENTITIES}
SELECT cafe_name, manager, manager_phone, first_day AS shift_start_at,
       IF(last_day > first_day, last_day, NULL) AS shift_end_at
FROM links
"""

TOP_BY_CHECK = f"""
WITH {CAFE_ENTITIES}
SELECT cafe_type,
       (row_number() OVER (PARTITION BY cafe_type ORDER BY avg(s.avg_check) DESC NULLS FIRST, cafe_name))::INT AS place,
       list_position(['coffee_shop', 'restaurant', 'bar', 'pizzeria'], cafe_type) AS type_order,
       cafe_name, {exact_quotient_sql("sum(s.avg_check)", "count(s.avg_check)", 8)} AS avg_check
FROM restaurants JOIN sales s USING (cafe_name) GROUP BY cafe_name, cafe_type QUALIFY place <= 3
"""

YEARLY_CHECK_CHANGES = f"""
WITH {CAFE_ENTITIES},
years AS (
    SELECT cafe_name, cafe_type, year(report_date)::INT AS sale_year, sum(avg_check) AS total, count(avg_check) AS n
    FROM restaurants JOIN sales USING (cafe_name) WHERE sale_year != 2023 GROUP BY ALL
)
SELECT y.cafe_name, y.cafe_type, y.sale_year,
       {exact_quotient_sql("y.total", "y.n", 8)} AS avg_check, {exact_quotient_sql("p.total", "p.n", 8)} AS prev_avg_check,
       {exact_quotient_sql("100 * (y.total * p.n - p.total * y.n)", "p.total * y.n", 16)} AS change_pct
FROM years y ASOF LEFT JOIN years p
    ON y.cafe_name = p.cafe_name AND y.cafe_type = p.cafe_type AND y.sale_year > p.sale_year
"""

MANAGER_TURNOVER = f"""
WITH {CAFE_ENTITIES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, cafe_name))::INT AS place, cafe_name, count(*) AS managers
FROM links GROUP BY cafe_name QUALIFY place <= 3
"""

MENU_ITEMS = f"""
WITH {CAFE_ENTITIES}, {MENU_ENTRIES}
SELECT cafe_name, section, dish, try_cast(price AS DECIMAL(12, 2)) AS price FROM entries
"""

LARGEST_MENU_SECTIONS = f"""
WITH {CAFE_ENTITIES}, {MENU_ENTRIES}
SELECT cafe_name, count(*) AS pizzas FROM restaurants JOIN entries USING (cafe_name) WHERE section = 'Пицца'
GROUP BY cafe_name QUALIFY pizzas = max(pizzas) OVER ()
"""

PRICIEST_DISHES = f"""
WITH {CAFE_ENTITIES}, {MENU_ENTRIES},
dearest AS (
    SELECT DISTINCT ON (cafe_name) * FROM entries WHERE section = 'Пицца' AND price IS NOT NULL
    ORDER BY price::DOUBLE DESC, dish
)
SELECT r.*, dish, try_cast(price AS DECIMAL(12, 2)) AS price FROM restaurants r JOIN dearest USING (cafe_name)
"""

DISTRICT_ASSIGNMENT = f"""
WITH {CAFE_ENTITIES}, {CONTAINMENT}
SELECT DISTINCT r.*, district_name FROM restaurants r LEFT JOIN inside USING (cafe_name, cafe_type, longitude, latitude)
"""

DISTRICT_EXTREMES = f"""
WITH {CAFE_ENTITIES}, {CONTAINMENT}
SELECT district_name, count(*) AS restaurants FROM inside GROUP BY 1
QUALIFY 1 IN (row_number() OVER (ORDER BY count(*), district_name),
              row_number() OVER (ORDER BY -count(*), district_name))
"""

DISTRICT_SUMMARY = f"""
WITH {CAFE_ENTITIES}, {CONTAINMENT}
SELECT district_name, cafe_type, count(DISTINCT (cafe_name, longitude, latitude)) AS restaurants,
       {_MEAN_CHECK} AS avg_check
FROM (SELECT DISTINCT * EXCLUDE (area) FROM inside)
LEFT JOIN (SELECT * FROM sales WHERE year(report_date) = 2024) USING (cafe_name)
GROUP BY 1, 2
"""
