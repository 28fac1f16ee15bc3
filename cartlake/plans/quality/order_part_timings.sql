-- uses: typed_orders, typed_order_items, typed_order_payments
SELECT topic, CASE
        WHEN order_id IN (SELECT order_id FROM lake_orders) THEN 'order_in_lake'
        WHEN first_sent IS NULL THEN 'no_order'
        WHEN msg_time < first_sent THEN 'before_order'
        WHEN msg_time <= first_sent + INTERVAL 1 MINUTE THEN 'within_a_minute'
        WHEN msg_time <= first_sent + INTERVAL 1 HOUR THEN 'within_an_hour'
        WHEN msg_time <= first_sent + INTERVAL 1 DAY THEN 'within_a_day'
        WHEN msg_time <= first_sent + INTERVAL 7 DAY THEN 'within_a_week'
        ELSE 'later'
    END AS timing,
    count(*) AS record_count, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM (
    SELECT 'order_items' AS topic, order_id, msg_time FROM typed_order_items
    UNION ALL SELECT 'order_payments', order_id, msg_time FROM typed_order_payments
)
LEFT JOIN (SELECT order_id, min(msg_time) AS first_sent FROM typed_orders GROUP BY order_id) USING (order_id)
GROUP BY 1, 2
