-- uses: typed_orders
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
    date_trunc('hour', order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end,
    count(*) AS record_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders
FROM typed_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
