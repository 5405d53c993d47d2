"""DuckDB reference queries for the rail jobs. Surrogate keys are omitted because their values are unspecified."""

from tallyloom.plans.sql import strict_timestamp_sql

VALID_MESSAGES = """
valid AS (
    SELECT * FROM rail_feed
    WHERE train_number IS NOT NULL AND car_number IS NOT NULL AND attach_date IS NOT NULL
      AND coalesce(car_type BETWEEN 1 AND 5, true) AND coalesce(detach_date > attach_date, true)
),
couplings AS (SELECT DISTINCT ON (train_number, car_number) * FROM valid ORDER BY feed_id DESC)"""

SHIPMENTS_AND_STOPS = """
shipments AS (SELECT DISTINCT ON (shipment_id) * FROM rail_feed WHERE shipment_id IS NOT NULL ORDER BY feed_id DESC),
stops AS (
    SELECT shipment_id, stop_no::INT AS stop_no, stop.station_code, stop.date_arrival
    FROM (SELECT shipment_id, unnest(route) AS stop, generate_subscripts(route, 1) AS stop_no FROM shipments)
)"""

ITINERARIES = f"""
WITH {SHIPMENTS_AND_STOPS},
timed AS (SELECT *, {strict_timestamp_sql("shipped_at", "%d.%m.%Y %H:%M:%S")} AS typed FROM shipments),
dated AS (SELECT *, {strict_timestamp_sql("date_arrival", "%d.%m.%Y")} AS typed FROM stops)
SELECT t.shipment_id, coalesce(d.stop_no, 0) AS stop_no, t.typed AS shipped_at, t.freight, d.station_code,
       d.typed::DATE AS date_arrival
FROM timed t
LEFT JOIN (SELECT * FROM dated WHERE date_arrival IS NULL OR typed IS NOT NULL) d ON d.shipment_id = t.shipment_id
WHERE t.shipped_at IS NULL OR t.typed IS NOT NULL
"""

TRAIN_MAKEUP = f"""
WITH {VALID_MESSAGES},
trains AS (SELECT DISTINCT ON (train_number) * FROM valid ORDER BY feed_id DESC),
cars AS (SELECT DISTINCT ON (car_number) * FROM valid ORDER BY feed_id DESC)
SELECT p.train_number, p.car_number, p.attach_date, p.detach_date, p.shipment_id,
       t.departure_station, t.departure_date, t.arrival_station, t.arrival_date,
       coalesce(c.car_type, 1)::SMALLINT AS car_type, c.date_entry
FROM couplings p JOIN trains t ON t.train_number = p.train_number JOIN cars c ON c.car_number = p.car_number
"""

SHIPMENT_CARRIERS = f"""
WITH {VALID_MESSAGES}, {SHIPMENTS_AND_STOPS},
carriers AS (SELECT DISTINCT ON (shipment_id) * FROM couplings ORDER BY feed_id DESC)
SELECT s.shipment_id, s.freight, c.train_number, c.car_number
FROM shipments s LEFT JOIN carriers c ON c.shipment_id = s.shipment_id
"""

STOPS_AFTER_CLOSURE = f"""
WITH {SHIPMENTS_AND_STOPS}
SELECT * FROM stops WHERE station_code IS NULL OR station_code NOT BETWEEN 13000 AND 13999
"""

REFERENCED_STATIONS = """
stations AS (
    SELECT departure_station AS station_code FROM rail_feed
    UNION SELECT arrival_station FROM rail_feed
    UNION SELECT stop.station_code FROM (SELECT unnest(route) AS stop FROM rail_feed)
)"""

CLOSURE_OUTCOMES = f"""
WITH {SHIPMENTS_AND_STOPS}, {REFERENCED_STATIONS},
counted AS (
    SELECT station_code, floor(station_code / 1000)::INT AS railway, count(stop_no) AS stops
    FROM stations LEFT JOIN stops USING (station_code)
    WHERE station_code IS NOT NULL
    GROUP BY station_code
)
SELECT *, IF(sum(stops) OVER (PARTITION BY railway) > 0, 'refused', 'deleted') AS outcome FROM counted
"""

FIRST_MERGED_TRAINS = f"""
WITH {VALID_MESSAGES}
SELECT DISTINCT ON (train_number) train_number, departure_station, departure_date, arrival_station, arrival_date,
       'inserted' AS action
FROM valid ORDER BY feed_id DESC
"""

RETIREMENTS = f"""
WITH {VALID_MESSAGES},
cars AS (SELECT DISTINCT ON (car_number) car_number, date_entry FROM valid ORDER BY feed_id DESC),
counted AS (
    SELECT car_number, cars.date_entry, count(*) FILTER ((detach_date < '2024-10-01') IS NOT true) AS remaining
    FROM cars JOIN couplings USING (car_number) GROUP BY ALL
)
SELECT car_number, date_entry, remaining AS couplings,
       IF(date_entry < '2010-01-01', IF(remaining > 0, 'refused', 'deleted'), 'kept') AS outcome,
       outcome != 'deleted' AS has_passport
FROM counted
"""

CLIENT_TERMS = """
discounts AS (SELECT DISTINCT ON (client_id) * FROM rail_discounts ORDER BY discount_id),
waybills AS (
    SELECT *, CASE speed_id WHEN 1 THEN 1.0 WHEN 2 THEN 1.6 WHEN 3 THEN 2.1 END AS coeff,
           (sender_id IS NULL OR sender_id IN (SELECT client_id FROM rail_clients))
           AND (receiver_id IS NULL OR receiver_id IN (SELECT client_id FROM rail_clients))
           AND (speed_id IS NULL OR speed_id BETWEEN 1 AND 3) AS sound
    FROM (SELECT DISTINCT ON (shipment_id) * FROM rail_waybills WHERE shipment_id IS NOT NULL ORDER BY waybill_id DESC)
)"""

CLIENT_ACCOUNTS = f"""
WITH {CLIENT_TERMS}
SELECT client_id, client_name, phone::VARCHAR AS phone, discount_id, discount,
       (SELECT count(*) FROM waybills WHERE sound AND sender_id = client_id) AS sent,
       (SELECT count(*) FROM waybills WHERE sound AND receiver_id = client_id) AS received,
       (SELECT sum(coeff) FROM waybills WHERE sound AND sender_id = client_id)::DECIMAL(18, 1) AS coeff_total
FROM rail_clients LEFT JOIN discounts USING (client_id)
"""

DATABASE_CTES = f"""
{VALID_MESSAGES}, {SHIPMENTS_AND_STOPS}, {CLIENT_TERMS},
stored AS (
    SELECT shipment_id, sender_id, receiver_id, coeff FROM shipments LEFT JOIN waybills USING (shipment_id)
    WHERE sound IS NOT false AND (shipped_at IS NULL OR {strict_timestamp_sql("shipped_at", "%d.%m.%Y %H:%M:%S")} IS NOT NULL)
),
heeded AS (SELECT * FROM valid WHERE shipment_id IS NULL OR shipment_id IN (SELECT shipment_id FROM stored)),
pairs AS (SELECT DISTINCT ON (train_number, car_number) * FROM heeded ORDER BY feed_id DESC),
carriers AS (SELECT DISTINCT ON (shipment_id) * FROM pairs ORDER BY feed_id DESC),
trains AS (SELECT DISTINCT ON (train_number) * FROM heeded ORDER BY feed_id DESC),
dated AS (SELECT * FROM stops WHERE date_arrival IS NULL OR {strict_timestamp_sql("date_arrival", "%d.%m.%Y")} IS NOT NULL)"""

DECOMMISSION_OUTCOMES = f"""
WITH {DATABASE_CTES}, {REFERENCED_STATIONS},
counted AS (
    SELECT s.station_code, floor(s.station_code / 1000)::INT AS railway,
           (SELECT count(*) FROM dated JOIN stored USING (shipment_id) WHERE station_code = s.station_code) AS stops,
           (SELECT count(*) FROM trains WHERE s.station_code IN (departure_station, arrival_station)) AS train_count
    FROM stations s WHERE s.station_code IS NOT NULL
)
SELECT station_code, railway, stops, train_count AS trains,
       IF(railway = 13, IF(train_count > 0, 'refused', 'deleted'), 'kept') AS outcome
FROM counted
"""

SHIPMENT_OVERVIEW = f"""
WITH {DATABASE_CTES}
SELECT s.shipment_id, sender.client_name AS sender_name, receiver.client_name AS receiver_name, coeff, discount,
       (SELECT count(*) FROM dated WHERE dated.shipment_id = s.shipment_id) AS stops,
       (SELECT count(*) FROM pairs WHERE pairs.shipment_id = s.shipment_id) AS couplings,
       c.train_number, c.car_number, t.arrival_station
FROM stored s
LEFT JOIN rail_clients sender ON sender.client_id = sender_id
LEFT JOIN rail_clients receiver ON receiver.client_id = receiver_id
LEFT JOIN discounts d ON d.client_id = sender_id
LEFT JOIN carriers c ON c.shipment_id = s.shipment_id
LEFT JOIN trains t ON t.train_number = c.train_number
"""
