-- Undeleted couriers that have a pending offer.
SELECT id, name, surname, patronymic, phone, is_blocked, is_warned, is_in_order, salary, cash, term
FROM couriers
WHERE NOT is_deleted AND id IN (SELECT courier_id FROM couriers_approvals)
