-- Courier profile next to every order of each open shift.
SELECT c.id AS courier_id, c.name, c.surname, c.patronymic, c.phone, c.email, c.picture, c.is_blocked,
  c.is_warned, c.is_in_order, c.current_rate_amount, c.current_rate_count, c.salary, c.cash, c.term,
  s.id AS session_id, s.session_day, s.start_time, s.end_time, s.transport, s.has_terminal,
  o.id AS order_id, o.status, o.delivery_address, o.order_price, o.courier_share
FROM couriers c
JOIN shifts s ON s.courier_id = c.id AND s.end_real_time IS NULL
JOIN delivery_orders o ON o.session_id = s.id
