-- Every courier with each open shift and its orders.
SELECT c.id AS courier_id, c.name, c.surname, c.patronymic, c.phone, c.is_blocked, c.is_warned,
  c.is_deleted, c.is_in_order, c.current_rate_amount, c.current_rate_count, c.salary, c.cash, c.term,
  s.id IS NOT NULL AS is_in_session, s.id AS session_id, o.id AS order_id, o.status AS order_status
FROM couriers c
LEFT JOIN shifts s ON s.courier_id = c.id AND s.end_real_time IS NULL
LEFT JOIN delivery_orders o ON o.session_id = s.id
