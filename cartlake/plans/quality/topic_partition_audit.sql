-- uses: topic_records
SELECT topic, msg_partition,
    count(*) AS record_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
    count(*) FILTER (record_key IS NULL) AS unkeyed_records,
    count(*) FILTER (record_key <> order_id) AS wrong_key_records,
    count(DISTINCT order_id) FILTER (order_id <> '' AND partitions > 1) AS split_orders
FROM (
    SELECT *, count(DISTINCT msg_partition) OVER (PARTITION BY topic, order_id) AS partitions
    FROM (SELECT *, doc ->> 'order_id' AS order_id FROM topic_records)
    WHERE topic IN ('orders', 'order_items', 'order_payments')
)
GROUP BY ALL
