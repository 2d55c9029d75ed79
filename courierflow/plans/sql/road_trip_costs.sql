WITH trips AS (
  SELECT o.id AS order_id, o.restaurant_id, r.location_lat AS a, r.location_lng AS b, o.address_lat AS c, o.address_lng AS d
  FROM delivery_orders o JOIN restaurants r ON r.id = o.restaurant_id
), found AS (
  SELECT t.order_id, arg_min(u.metres, u.id) AS metres
  FROM trips t JOIN routes u ON u.rank = 1 AND round(u.from_lat, 5) = round(t.a, 5) AND round(u.from_lng, 5) = round(t.b, 5)
    AND round(u.to_lat, 5) = round(t.c, 5) AND round(u.to_lng, 5) = round(t.d, 5)
  GROUP BY 1
)
SELECT t.order_id, t.restaurant_id, f.metres IS NULL AS is_estimate,
  coalesce(trunc(f.metres), floor(2 * 3961.0 * 1609.344 * asin(sqrt(least(1.0, pow(sin((radians(c) - radians(a)) / 2), 2)
    + cos(radians(a)) * cos(radians(c)) * pow(sin((radians(d) - radians(b)) / 2), 2))))))::BIGINT AS cost
FROM trips t LEFT JOIN found f USING (order_id)
