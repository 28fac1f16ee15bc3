-- uses: typed_orders, typed_order_payments
SELECT c.order_id, order_purchase_timestamp, p.msg_time IS NOT NULL AS is_paid, p.msg_time AS payment_time,
    payment_sequential, payment_type, payment_value
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL) c
LEFT JOIN typed_order_payments p
    ON p.order_id = c.order_id
    AND p.msg_time BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 24 HOUR
