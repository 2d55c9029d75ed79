-- Balances from the finished orders of each courier's shifts.
WITH t AS (
  SELECT s.courier_id,
    sum(CASE WHEN o.status IN ('Success', 'FailureByRestaurant') THEN o.courier_share - 1500 ELSE 0 END) AS salary,
    sum(CASE WHEN o.status = 'Success' AND o.method = 'Cash' THEN o.order_price ELSE 0 END) AS cash,
    sum(CASE WHEN o.status = 'Success' AND o.method = 'Card' THEN o.order_price ELSE 0 END) AS term
  FROM delivery_orders o JOIN shifts s ON s.id = o.session_id GROUP BY s.courier_id
)
SELECT c.id, CAST(coalesce(t.salary, 0) AS BIGINT) AS salary, CAST(coalesce(t.cash, 0) AS BIGINT) AS cash,
  CAST(coalesce(t.term, 0) AS BIGINT) AS term
FROM couriers c LEFT JOIN t ON t.courier_id = c.id
