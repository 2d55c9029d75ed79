-- Last position event per courier by (time, pings before shift ends, seq); keep it if it is a ping with a location.
WITH ev AS (
  SELECT courier_id, "timestamp" AS t, 0 AS k, seq, location IS NOT NULL AS present,
    location.lat AS lat, location.lng AS lng
  FROM (SELECT DISTINCT ON (seq) * FROM courier_pings)
  UNION ALL
  SELECT courier_id, CAST(floor(epoch(ts)) AS BIGINT), 1, seq, false, NULL, NULL
  FROM (SELECT DISTINCT ON (seq) * FROM courier_requests WHERE kind = 'end_shift')
), last AS (
  SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY t DESC, k DESC, seq DESC) AS rn FROM ev
)
SELECT courier_id, lat, lng, t AS "timestamp" FROM last WHERE rn = 1 AND present
