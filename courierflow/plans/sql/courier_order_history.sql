-- Assigned orders finished or delivered, with the first rating.
WITH r AS (
  SELECT order_id, look, politeness FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn FROM courier_rating
  ) WHERE rn = 1
)
SELECT o.id AS order_id, s.courier_id, o.status, r.look, r.politeness
FROM delivery_orders o
JOIN shifts s ON s.id = o.session_id
JOIN restaurants re ON re.id = o.restaurant_id
LEFT JOIN r ON r.order_id = o.id
WHERE o.status IN ('Success', 'FailureByCourier', 'FailureByRestaurant', 'Delivered')
