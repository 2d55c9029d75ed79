WITH spans AS (
  SELECT *, session_day + to_seconds(start_time) AS s, session_day + to_seconds(coalesce(end_real_time, end_time)) AS e
  FROM shifts
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour, s, e, courier_id, transport, has_terminal
  FROM spans WHERE s < e
), on_shift AS (
  SELECT hour, count(DISTINCT courier_id) AS couriers,
    count(DISTINCT courier_id) FILTER (WHERE transport = 'Car') AS car_couriers,
    count(DISTINCT courier_id) FILTER (WHERE has_terminal) AS terminal_couriers
  FROM hours WHERE hour < e GROUP BY hour
), created AS (
  SELECT date_trunc('hour', creation_datetime) AS hour, count(*) AS orders,
    count(*) FILTER (WHERE is_big_order) AS big_orders, count(*) FILTER (WHERE method = 'Card') AS card_orders
  FROM delivery_orders WHERE creation_datetime IS NOT NULL GROUP BY 1
)
SELECT hour, coalesce(couriers, 0) AS couriers, coalesce(car_couriers, 0) AS car_couriers,
  coalesce(terminal_couriers, 0) AS terminal_couriers, coalesce(orders, 0) AS orders,
  coalesce(big_orders, 0) AS big_orders, coalesce(card_orders, 0) AS card_orders
FROM on_shift FULL JOIN created USING (hour)
