-- Settlement of every restaurant for orders finalized in [2025-03-17, 2025-03-24).
WITH counted AS (
  SELECT * FROM delivery_orders
  WHERE status IN ('Success', 'FailureByCourier', 'FailureByRestaurant')
    AND finalize_datetime >= TIMESTAMP '2025-03-17 00:00:00'
    AND finalize_datetime < TIMESTAMP '2025-03-24 00:00:00'
    AND restaurant_id IS NOT NULL
), agg AS (
  SELECT restaurant_id,
    CAST(count(*) FILTER (WHERE method = 'Card') AS BIGINT) AS card_count,
    CAST(coalesce(sum(order_price) FILTER (WHERE method = 'Card'), 0) AS BIGINT) AS card_sum,
    CAST(count(*) FILTER (WHERE method = 'Cash') AS BIGINT) AS cash_count,
    CAST(coalesce(sum(order_price) FILTER (WHERE method = 'Cash'), 0) AS BIGINT) AS cash_sum,
    CAST(count(*) FILTER (WHERE method = 'AlreadyPayed') AS BIGINT) AS prepaid_count,
    CAST(count(*) FILTER (WHERE status = 'FailureByRestaurant') AS BIGINT) AS rejected_count,
    CAST(coalesce(sum(order_price) FILTER (WHERE status = 'FailureByRestaurant'), 0) AS BIGINT) AS rejected_sum,
    CAST(coalesce(sum(courier_share), 0) AS BIGINT) AS delivery_sum
  FROM counted GROUP BY restaurant_id
), z AS (
  SELECT r.id AS restaurant_id, r.name,
    coalesce(a.card_count, 0) AS card_count, coalesce(a.card_sum, 0) AS card_sum,
    coalesce(a.cash_count, 0) AS cash_count, coalesce(a.cash_sum, 0) AS cash_sum,
    coalesce(a.prepaid_count, 0) AS prepaid_count, coalesce(a.rejected_count, 0) AS rejected_count,
    coalesce(a.rejected_sum, 0) AS rejected_sum, coalesce(a.delivery_sum, 0) AS delivery_sum
  FROM restaurants r LEFT JOIN agg a ON a.restaurant_id = r.id
)
SELECT *, CAST(card_count + cash_count + prepaid_count AS BIGINT) AS order_count,
  CAST(card_sum * 2 // 10000 AS BIGINT) AS terminal_fee,
  CAST(delivery_sum // 100 AS BIGINT) AS delivery_fee,
  CAST((delivery_sum + card_sum * 98 // 100) // 100 AS BIGINT) AS payout
FROM z
