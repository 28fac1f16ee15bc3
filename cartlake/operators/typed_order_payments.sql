-- The accepted payment records, typed.
-- uses: topic_records
SELECT msg_partition, msg_offset, msg_time,
    doc ->> 'order_id' AS order_id,
    TRY_CAST(regexp_extract(doc ->> 'payment_sequential', '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)
        AS payment_sequential,
    doc ->> 'payment_type' AS payment_type,
    TRY_CAST(regexp_extract(doc ->> 'payment_installments', '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)
        AS payment_installments,
    TRY_CAST(doc ->> 'payment_value' AS DOUBLE) AS payment_value
FROM topic_records
WHERE topic = 'order_payments' AND order_id IS NOT NULL
