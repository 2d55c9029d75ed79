-- Orders from any shift of courier 1.
SELECT id, session_id, restaurant_id, status, order_price, courier_share, creation_datetime
FROM delivery_orders WHERE session_id IN (SELECT id FROM shifts WHERE courier_id = 1)
