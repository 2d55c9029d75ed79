-- Stored rating counters plus the first rating of each order.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn FROM courier_rating) WHERE rn = 1
), t AS (
  SELECT courier_id, sum(look + politeness) AS amount, 2 * count(*) AS cnt FROM r GROUP BY courier_id
)
SELECT c.id, CAST(c.current_rate_amount + coalesce(t.amount, 0) AS BIGINT) AS current_rate_amount,
  CAST(c.current_rate_count + coalesce(t.cnt, 0) AS BIGINT) AS current_rate_count
FROM couriers c LEFT JOIN t ON t.courier_id = c.id
