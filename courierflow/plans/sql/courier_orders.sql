-- Assigned orders with both points and the first rating.
WITH r AS (
  SELECT order_id, look, politeness FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn FROM courier_rating
  ) WHERE rn = 1
)
SELECT o.id AS order_id, s.courier_id, o.session_id, o.restaurant_id, re.name AS restaurant_name,
  re.address AS restaurant_address, re.location_lat AS restaurant_lat, re.location_lng AS restaurant_lng,
  o.delivery_address, o.address_lat, o.address_lng, o.status, o.method, o.order_price, o.courier_share,
  o.creation_datetime, r.look, r.politeness
FROM delivery_orders o
JOIN shifts s ON s.id = o.session_id
JOIN restaurants re ON re.id = o.restaurant_id
LEFT JOIN r ON r.order_id = o.id
