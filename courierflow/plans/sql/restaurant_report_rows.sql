-- Finished orders with their report columns.
SELECT id AS order_id, restaurant_id, status, method, order_price, courier_share, client_phone,
  delivery_address, creation_datetime, take_datetime, delivery_datetime, finalize_datetime, finalize_comment
FROM delivery_orders WHERE status IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
