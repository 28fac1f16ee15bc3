-- One row per order with each column's greatest value.
SELECT order_id, max(COLUMNS(* EXCLUDE order_id)), count(*) FILTER (order_status = 'canceled') > 0 AS is_canceled
FROM lake_orders
GROUP BY order_id
