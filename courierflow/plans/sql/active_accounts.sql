-- Undeleted couriers, restaurants and curators.
SELECT 'courier' AS role, id, name, phone, email, creation_datetime FROM couriers WHERE NOT is_deleted
UNION ALL
SELECT 'restaurant', id, name, phone, email, creation_datetime FROM restaurants WHERE NOT is_deleted
UNION ALL
SELECT 'curator', id, name, phone, CAST(NULL AS VARCHAR), creation_datetime FROM curators WHERE NOT is_deleted
