-- First rating (lowest id) of each order.
SELECT order_id, id, courier_id, look, politeness FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS rn FROM courier_rating
) WHERE rn = 1
