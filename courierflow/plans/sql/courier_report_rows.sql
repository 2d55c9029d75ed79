-- Finished orders of shifts of 2025-03-26 with the courier's salary.
SELECT o.id AS order_id, s.courier_id, s.session_day, s.start_time, s.end_time, s.end_real_time,
  o.status, o.method, o.order_price, o.courier_share, o.courier_share - 1500 AS courier_salary,
  o.delivery_address, o.client_phone, o.creation_datetime, o.take_datetime, o.delivery_datetime,
  o.finalize_datetime
FROM delivery_orders o JOIN shifts s ON s.id = o.session_id
WHERE o.status IN ('Success', 'FailureByCourier', 'FailureByRestaurant') AND s.session_day = DATE '2025-03-26'
