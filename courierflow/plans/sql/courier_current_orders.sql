-- Assigned orders neither finished nor delivered.
SELECT o.id AS order_id, s.courier_id, o.status, o.restaurant_id
FROM delivery_orders o
JOIN shifts s ON s.id = o.session_id
JOIN restaurants re ON re.id = o.restaurant_id
WHERE o.status NOT IN ('Success', 'FailureByCourier', 'FailureByRestaurant', 'Delivered')
