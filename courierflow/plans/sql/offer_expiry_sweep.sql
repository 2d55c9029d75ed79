-- Offers dropped by the sweep at 2025-03-27 18:00:00.
WITH swept AS (
  SELECT DISTINCT courier_id FROM couriers_approvals
  WHERE epoch_us(TIMESTAMP '2025-03-27 18:00:00') - epoch_us(datetime) > 300000000
)
SELECT a.id AS offer_id, a.courier_id, a.order_id,
  CASE WHEN o.status = 'CourierConfirmation' THEN 'CourierFinding' ELSE o.status END AS order_status,
  coalesce(c.id IS NOT NULL AND NOT c.is_in_order, false) AS courier_warned
FROM couriers_approvals a
JOIN swept s ON s.courier_id = a.courier_id
LEFT JOIN delivery_orders o ON o.id = a.order_id
LEFT JOIN couriers c ON c.id = a.courier_id
