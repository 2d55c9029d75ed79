-- The roster with each courier's current position.
WITH ev AS (
  SELECT courier_id, "timestamp" AS t, 0 AS k, seq, location IS NOT NULL AS present,
    location.lat AS lat, location.lng AS lng
  FROM (SELECT DISTINCT ON (seq) * FROM courier_pings)
  UNION ALL
  SELECT courier_id, CAST(floor(epoch(ts)) AS BIGINT), 1, seq, false, NULL, NULL
  FROM (SELECT DISTINCT ON (seq) * FROM courier_requests WHERE kind = 'end_shift')
), loc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY t DESC, k DESC, seq DESC) AS rn FROM ev)
  WHERE rn = 1 AND present
)
SELECT c.id AS courier_id, s.id AS session_id, o.id AS order_id, s.id IS NOT NULL AS is_in_session,
  l.lat AS courier_lat, l.lng AS courier_lng, l.t AS position_timestamp
FROM couriers c
LEFT JOIN shifts s ON s.courier_id = c.id AND s.end_real_time IS NULL
LEFT JOIN delivery_orders o ON o.session_id = s.id
LEFT JOIN loc l ON l.courier_id = c.id
