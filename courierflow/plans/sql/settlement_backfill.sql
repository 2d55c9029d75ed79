-- Settlement of every restaurant for each of the weeks starting 2025-03-03, 03-10 and 03-17.
WITH weeks AS (
  SELECT * FROM (VALUES (DATE '2025-03-03'), (DATE '2025-03-10'), (DATE '2025-03-17')) w(week_start)
), counted AS (
  SELECT o.*, w.week_start FROM delivery_orders o JOIN weeks w
    ON o.finalize_datetime >= w.week_start AND o.finalize_datetime < w.week_start + INTERVAL 7 DAY
  WHERE o.status IN ('Success', 'FailureByCourier', 'FailureByRestaurant') AND o.restaurant_id IS NOT NULL
), agg AS (
  SELECT restaurant_id, week_start,
    count(*) FILTER (WHERE method = 'Card') AS card_count,
    coalesce(sum(order_price) FILTER (WHERE method = 'Card'), 0) AS card_sum,
    count(*) FILTER (WHERE method = 'Cash') AS cash_count,
    coalesce(sum(order_price) FILTER (WHERE method = 'Cash'), 0) AS cash_sum,
    count(*) FILTER (WHERE method = 'AlreadyPayed') AS prepaid_count,
    count(*) FILTER (WHERE status = 'FailureByRestaurant') AS rejected_count,
    coalesce(sum(order_price) FILTER (WHERE status = 'FailureByRestaurant'), 0) AS rejected_sum,
    coalesce(sum(courier_share), 0) AS delivery_sum
  FROM counted GROUP BY restaurant_id, week_start
), z AS (
  SELECT r.id AS restaurant_id, w.week_start,
    CAST(coalesce(a.card_count, 0) AS BIGINT) AS card_count, CAST(coalesce(a.card_sum, 0) AS BIGINT) AS card_sum,
    CAST(coalesce(a.cash_count, 0) AS BIGINT) AS cash_count, CAST(coalesce(a.cash_sum, 0) AS BIGINT) AS cash_sum,
    CAST(coalesce(a.prepaid_count, 0) AS BIGINT) AS prepaid_count,
    CAST(coalesce(a.rejected_count, 0) AS BIGINT) AS rejected_count,
    CAST(coalesce(a.rejected_sum, 0) AS BIGINT) AS rejected_sum,
    CAST(coalesce(a.delivery_sum, 0) AS BIGINT) AS delivery_sum
  FROM restaurants r CROSS JOIN weeks w
  LEFT JOIN agg a ON a.restaurant_id = r.id AND a.week_start = w.week_start
)
SELECT *, CAST(card_count + cash_count + prepaid_count AS BIGINT) AS order_count,
  CAST(card_sum * 2 // 10000 AS BIGINT) AS terminal_fee,
  CAST(delivery_sum // 100 AS BIGINT) AS delivery_fee,
  CAST((delivery_sum + card_sum * 98 // 100) // 100 AS BIGINT) AS payout
FROM z
