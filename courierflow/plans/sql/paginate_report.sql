-- Finished orders numbered per restaurant (null is one owner) by order id into pages of 100.
SELECT id AS order_id, restaurant_id,
  CAST((rn - 1) // 100 + 1 AS INTEGER) AS page, CAST((rn - 1) % 100 + 1 AS INTEGER) AS line
FROM (
  SELECT id, restaurant_id, row_number() OVER (PARTITION BY restaurant_id ORDER BY id) AS rn
  FROM delivery_orders WHERE status IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
)
