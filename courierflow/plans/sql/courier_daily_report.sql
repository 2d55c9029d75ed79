-- Finished orders of every courier, numbered per courier by order id into pages of 100.
SELECT courier_id, CAST((rn - 1) // 100 + 1 AS INTEGER) AS page, CAST((rn - 1) % 100 + 1 AS INTEGER) AS line,
  order_id, session_day, start_time, end_time, end_real_time, status, method, order_price, courier_share,
  courier_salary, delivery_address, creation_datetime, finalize_datetime
FROM (
  SELECT s.courier_id, o.id AS order_id, s.session_day, s.start_time, s.end_time, s.end_real_time, o.status,
    o.method, o.order_price, o.courier_share, o.courier_share - 1500 AS courier_salary, o.delivery_address,
    o.creation_datetime, o.finalize_datetime,
    row_number() OVER (PARTITION BY s.courier_id ORDER BY o.id) AS rn
  FROM delivery_orders o JOIN shifts s ON s.id = o.session_id
  WHERE o.status IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
)
