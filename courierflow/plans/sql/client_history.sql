WITH o AS (
  SELECT *, regexp_replace(client_phone, '[^0-9]', '', 'g') AS digits FROM delivery_orders
)
SELECT right(digits, 10) AS client, count(*) AS orders,
  count(*) FILTER (WHERE status = 'Success') AS successful_orders,
  CAST(coalesce(sum(order_price) FILTER (WHERE status = 'Success'), 0) AS BIGINT) AS spent,
  count(DISTINCT restaurant_id) AS restaurants,
  min(creation_datetime) AS first_order, max(creation_datetime) AS last_order,
  first(delivery_address ORDER BY creation_datetime DESC NULLS LAST, id DESC) AS last_address
FROM o
WHERE digits <> ''
GROUP BY 1
