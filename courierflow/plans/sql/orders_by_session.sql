-- Orders of every shift of 2025-03-27.
SELECT id, session_id, restaurant_id, status, method, order_price, courier_share, creation_datetime
FROM delivery_orders WHERE session_id IN (SELECT id FROM shifts WHERE session_day = DATE '2025-03-27')
