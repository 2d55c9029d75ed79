-- Live orders with the current position of their courier.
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
SELECT o.id AS order_id, o.restaurant_id, o.status, c.id AS courier_id, l.lat AS courier_lat,
  l.lng AS courier_lng, l.t AS position_timestamp
FROM delivery_orders o
LEFT JOIN shifts s ON s.id = o.session_id
LEFT JOIN couriers c ON c.id = s.courier_id
LEFT JOIN loc l ON l.courier_id = c.id
WHERE o.status NOT IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
