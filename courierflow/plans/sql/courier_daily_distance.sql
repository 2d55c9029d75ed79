WITH pings AS (
    SELECT DISTINCT seq, courier_id, timestamp, location.lat AS lat, location.lng AS lng,
           DATE '1970-01-01' + CAST(floor(timestamp / 86400.0) AS INTEGER) AS day
    FROM courier_pings
    WHERE location IS NULL
       OR (location.lat IS NOT NULL AND location.lng IS NOT NULL AND NOT (location.lat = 0 AND location.lng = 0))
), steps AS (
    SELECT *, lag(lat) OVER track AS lat0, lag(lng) OVER track AS lng0
    FROM pings
    WINDOW track AS (PARTITION BY courier_id, day ORDER BY timestamp, seq)
), legs AS (
    SELECT *, pow(sin(radians(lat - lat0) / 2), 2)
              + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2) AS h
    FROM steps
    WHERE lat IS NOT NULL
)
SELECT courier_id, CAST(day AS DATE) AS day, count(*) AS positions, count(lat0) AS legs,
       coalesce(sum(2 * 3961 * 1609.344 * asin(sqrt(least(1.0, h)))) FILTER (h IS NOT NULL), 0.0) AS metres
FROM legs
GROUP BY courier_id, day
