-- All orders of restaurant 1.
SELECT id, restaurant_id, session_id, status, method, order_price, courier_share, creation_datetime,
  finalize_datetime
FROM delivery_orders WHERE restaurant_id = 1
