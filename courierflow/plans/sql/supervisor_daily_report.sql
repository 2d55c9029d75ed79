-- All finished orders with courier name and phone, numbered over the whole report into pages of 100.
SELECT CAST((rn - 1) // 100 + 1 AS INTEGER) AS page, CAST((rn - 1) % 100 + 1 AS INTEGER) AS line,
  order_id, courier_id, name, surname, phone, session_day, start_time, end_time, end_real_time, client_phone,
  status, method, order_price, delivery_cost, courier_salary, creation_datetime, finalize_datetime
FROM (
  SELECT o.id AS order_id, c.id AS courier_id, c.name, c.surname, c.phone, s.session_day, s.start_time,
    s.end_time, s.end_real_time, o.client_phone, o.status, o.method, o.order_price,
    o.courier_share AS delivery_cost, o.courier_share - 1500 AS courier_salary, o.creation_datetime,
    o.finalize_datetime, row_number() OVER (ORDER BY o.id) AS rn
  FROM delivery_orders o JOIN shifts s ON s.id = o.session_id JOIN couriers c ON c.id = s.courier_id
  WHERE o.status IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
)
