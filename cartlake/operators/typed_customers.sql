-- The accepted customer records.
-- uses: topic_records
SELECT msg_partition, msg_offset, msg_time,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'customer_unique_id' AS customer_unique_id,
    doc ->> 'customer_zip_code_prefix' AS customer_zip_code_prefix,
    doc ->> 'customer_city' AS customer_city,
    doc ->> 'customer_state' AS customer_state
FROM topic_records
WHERE topic = 'customers' AND customer_id IS NOT NULL
