-- Estimated trip length in metres from the restaurant to the delivery address.
SELECT o.id AS order_id, o.restaurant_id,
  CAST(floor(2 * 3961e0 * 1609.344e0 * asin(sqrt(least(
    pow(sin((radians(o.address_lat) - radians(r.location_lat)) / 2), 2)
    + cos(radians(r.location_lat)) * cos(radians(o.address_lat)) * pow(sin((radians(o.address_lng) - radians(r.location_lng)) / 2), 2),
    1e0)))) AS BIGINT) AS cost,
  true AS is_estimate
FROM delivery_orders o JOIN restaurants r ON r.id = o.restaurant_id
