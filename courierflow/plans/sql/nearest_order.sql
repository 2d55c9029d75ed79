-- The closest order each qualified work request may carry, ties to the lowest order id.
WITH new_req AS (
  SELECT DISTINCT ON (seq) * FROM courier_requests WHERE kind = 'start_shift' AND session_id IS NOT NULL
), new_valid AS (
  SELECT seq, ts, courier_id, session_id, body FROM new_req
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.start_time') = 'VARCHAR' AND json_type(body, '$.end_time') = 'VARCHAR'
    AND json_type(body, '$.has_terminal') = 'BOOLEAN' AND json_type(body, '$.transport') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(body, '$.start_time'), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(json_extract_string(body, '$.end_time'), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND json_extract_string(body, '$.transport') IN ('Car', 'Feet', 'Bicycle')
), new_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, seq) AS rn FROM new_valid)
  WHERE rn = 1 AND session_id NOT IN (SELECT id FROM shifts)
), all_shifts AS (
  SELECT id, courier_id, session_day, end_time, end_real_time, has_terminal, transport,
    CAST(session_day AS TIMESTAMP) + to_seconds(start_time) AS start_ts
  FROM shifts
  UNION ALL
  SELECT session_id, courier_id, CAST(ts AS DATE),
    CAST(substr(json_extract_string(body, '$.end_time'), 1, 2) AS INTEGER) * 3600
      + CAST(substr(json_extract_string(body, '$.end_time'), 4, 2) AS INTEGER) * 60
      + CAST(substr(json_extract_string(body, '$.end_time'), 7, 2) AS INTEGER),
    NULL, CAST(json_extract(body, '$.has_terminal') AS BOOLEAN), json_extract_string(body, '$.transport'),
    greatest(CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds(
      CAST(substr(json_extract_string(body, '$.start_time'), 1, 2) AS INTEGER) * 3600
      + CAST(substr(json_extract_string(body, '$.start_time'), 4, 2) AS INTEGER) * 60
      + CAST(substr(json_extract_string(body, '$.start_time'), 7, 2) AS INTEGER)), ts)
  FROM new_first
), ends AS (
  SELECT DISTINCT ON (seq) courier_id, ts FROM courier_requests WHERE kind = 'end_shift'
), req AS (
  SELECT DISTINCT ON (seq) seq, ts, courier_id, lat, lng FROM courier_requests
  WHERE kind = 'find_order' AND lat IS NOT NULL AND lng IS NOT NULL
), qualified AS (
  SELECT * FROM (
    SELECT r.*, s.id AS session_id, s.transport, s.has_terminal,
      row_number() OVER (PARTITION BY r.seq ORDER BY s.id DESC) AS rn
    FROM req r
    JOIN couriers c ON c.id = r.courier_id AND NOT c.is_blocked
    JOIN all_shifts s ON s.courier_id = r.courier_id AND s.session_day = CAST(r.ts AS DATE)
      AND s.start_ts <= r.ts AND r.ts <= CAST(s.session_day AS TIMESTAMP) + to_seconds(s.end_time)
      AND s.end_real_time IS NULL
    WHERE NOT EXISTS (SELECT 1 FROM ends e WHERE e.courier_id = r.courier_id AND e.ts >= s.start_ts AND e.ts <= r.ts)
  ) WHERE rn = 1
), waiting AS (
  SELECT o.*, re.location_lat, re.location_lng FROM delivery_orders o JOIN restaurants re ON re.id = o.restaurant_id
  WHERE o.status = 'CourierFinding'
), pairs AS (
  SELECT q.seq, q.courier_id, q.session_id, w.id AS order_id, w.restaurant_id,
    2 * 3961e0 * asin(sqrt(least(
      pow(sin((radians(w.location_lat) - radians(q.lat)) / 2), 2)
      + cos(radians(q.lat)) * cos(radians(w.location_lat)) * pow(sin((radians(w.location_lng) - radians(q.lng)) / 2), 2),
      1e0))) AS raw
  FROM qualified q JOIN waiting w
    ON (NOT w.is_big_order OR q.transport = 'Car') AND (w.method <> 'Card' OR q.has_terminal)
)
SELECT p.seq, CAST(1 AS INTEGER) AS rank, p.courier_id, p.order_id, p.restaurant_id,
  round(p.raw, 6) AS distance_miles, o.details, o.is_big_order, o.delivery_address, o.address_lat,
  o.address_lng, o.method, o.courier_share, o.order_price, o.cooking_time
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY raw, order_id) AS rn FROM pairs) p
JOIN delivery_orders o ON o.id = p.order_id
WHERE p.rn = 1
