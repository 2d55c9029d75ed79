-- Messages created strictly after each courier, without a read receipt.
SELECT c.id AS courier_id, n.id AS notific_id, n.title, n.message
FROM couriers c JOIN notifications n ON n.creation_datetime > c.creation_datetime
WHERE NOT EXISTS (SELECT 1 FROM notifications_to_couriers r WHERE r.courier_id = c.id AND r.notific_id = n.id)
