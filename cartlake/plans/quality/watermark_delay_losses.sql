-- uses: typed_orders
SELECT delay_hours, count(order_id) AS record_count,
    count(*) FILTER (micros_behind > 3.6e9 * delay_hours) AS late_records,
    count(DISTINCT order_id) AS order_count,
    order_count - count(DISTINCT order_id) FILTER (micros_behind <= 3.6e9 * delay_hours) AS lost_orders
FROM (VALUES (1), (6), (24), (168), (720), (2160)) AS delays(delay_hours)
LEFT JOIN (
    SELECT order_id,
        max(epoch_us(order_purchase_timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            - epoch_us(order_purchase_timestamp) AS micros_behind
    FROM typed_orders
    WHERE order_purchase_timestamp IS NOT NULL
) ON true
GROUP BY delay_hours
