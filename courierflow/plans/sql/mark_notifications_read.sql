-- Receipts after recording every unread message.
WITH unread AS (
  SELECT c.id AS courier_id, n.id AS notific_id
  FROM couriers c JOIN notifications n ON n.creation_datetime > c.creation_datetime
  WHERE NOT EXISTS (SELECT 1 FROM notifications_to_couriers r WHERE r.courier_id = c.id AND r.notific_id = n.id)
)
SELECT DISTINCT courier_id, notific_id, false AS is_new FROM notifications_to_couriers
UNION ALL
SELECT courier_id, notific_id, true FROM unread
