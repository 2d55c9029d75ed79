-- Stored balances after the payouts: only the first true flag of each payout counts.
WITH p AS (
  SELECT DISTINCT ON (seq) courier_id, body FROM courier_requests WHERE kind = 'payout'
), v AS (
  SELECT courier_id,
    CASE WHEN coalesce(CAST(json_extract(body, '$.all') AS BOOLEAN), false) THEN 'all'
         WHEN coalesce(CAST(json_extract(body, '$.salary') AS BOOLEAN), false) THEN 'salary'
         WHEN coalesce(CAST(json_extract(body, '$.card') AS BOOLEAN), false) THEN 'card'
         WHEN coalesce(CAST(json_extract(body, '$.cash') AS BOOLEAN), false) THEN 'cash' END AS target
  FROM p WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), z AS (
  SELECT courier_id, bool_or(target IN ('all', 'salary')) AS zs, bool_or(target IN ('all', 'cash')) AS zc,
    bool_or(target IN ('all', 'card')) AS zt
  FROM v GROUP BY courier_id
)
SELECT c.id,
  CASE WHEN NOT c.is_deleted AND coalesce(z.zs, false) THEN 0 ELSE c.salary END AS salary,
  CASE WHEN NOT c.is_deleted AND coalesce(z.zc, false) THEN 0 ELSE c.cash END AS cash,
  CASE WHEN NOT c.is_deleted AND coalesce(z.zt, false) THEN 0 ELSE c.term END AS term
FROM couriers c LEFT JOIN z ON z.courier_id = c.id
