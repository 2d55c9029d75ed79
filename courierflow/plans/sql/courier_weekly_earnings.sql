SELECT s.courier_id,
       CAST(date_trunc('week', o.finalize_datetime) AS DATE) AS week_start,
       count(*) AS paid_orders,
       CAST(sum(o.courier_share - 1500) AS BIGINT) AS salary,
       CAST(sum(CASE WHEN o.status = 'Success' AND o.method = 'Cash' THEN o.order_price ELSE 0 END) AS BIGINT) AS cash,
       CAST(sum(CASE WHEN o.status = 'Success' AND o.method = 'Card' THEN o.order_price ELSE 0 END) AS BIGINT) AS term
FROM delivery_orders o
JOIN shifts s ON s.id = o.session_id
WHERE o.status IN ('Success', 'FailureByRestaurant') AND o.finalize_datetime IS NOT NULL
GROUP BY ALL
