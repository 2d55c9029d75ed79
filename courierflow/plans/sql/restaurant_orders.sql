-- Every order with its courier, if the shift and the courier exist.
SELECT o.id AS order_id, o.restaurant_id, o.session_id, o.details, o.is_big_order, o.delivery_address,
  o.address_lat, o.address_lng, o.method, o.courier_share, o.order_price, o.cooking_time,
  o.client_phone, o.client_comment, o.status, o.finalize_comment, o.finalize_datetime,
  o.take_datetime, o.delivery_datetime, o.creation_datetime,
  c.id AS courier_id, c.name AS courier_name, c.surname AS courier_surname, c.phone AS courier_phone
FROM delivery_orders o
LEFT JOIN shifts s ON s.id = o.session_id
LEFT JOIN couriers c ON c.id = s.courier_id
