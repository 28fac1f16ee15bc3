-- All records of the six topics, with the payload as text and, if it is a JSON object, as doc.
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
FROM (
    SELECT topic, msg_partition, msg_offset, msg_time, decode(msg_key) AS record_key, decode(msg_value) AS payload
    FROM (
        SELECT 'orders' AS topic, * FROM topic_orders
        UNION ALL BY NAME SELECT 'order_items' AS topic, * FROM topic_order_items
        UNION ALL BY NAME SELECT 'order_payments' AS topic, * FROM topic_order_payments
        UNION ALL BY NAME SELECT * FROM topic_reference WHERE topic IN ('customers', 'products', 'sellers')
    )
)
