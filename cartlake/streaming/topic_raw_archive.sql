SELECT topic, msg_partition, msg_offset, msg_time, msg_time::DATE AS record_date, lower(hex(msg_key)) AS key_hex,
    octet_length(msg_value) AS value_bytes, sha256(msg_value) AS value_sha256
FROM (
    SELECT 'orders' AS topic, * FROM topic_orders
    UNION ALL BY NAME SELECT 'order_items' AS topic, * FROM topic_order_items
    UNION ALL BY NAME SELECT 'order_payments' AS topic, * FROM topic_order_payments
    UNION ALL BY NAME SELECT * FROM topic_reference WHERE topic IN ('customers', 'products', 'sellers')
)
