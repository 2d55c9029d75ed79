-- Orders not yet finished, with their courier.
SELECT o.id AS order_id, o.restaurant_id, o.status, c.id AS courier_id, o.creation_datetime
FROM delivery_orders o
LEFT JOIN shifts s ON s.id = o.session_id
LEFT JOIN couriers c ON c.id = s.courier_id
WHERE o.status NOT IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
