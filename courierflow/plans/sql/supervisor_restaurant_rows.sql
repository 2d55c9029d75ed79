-- Finished orders with the restaurant's name, phone and address.
SELECT o.id AS order_id, o.restaurant_id, r.name AS restaurant_name, r.phone AS restaurant_phone,
  r.address AS restaurant_address, o.status, o.method, o.order_price, o.courier_share, o.finalize_datetime
FROM delivery_orders o JOIN restaurants r ON r.id = o.restaurant_id
WHERE o.status IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
