-- The accepted order records, typed.
-- uses: topic_records
SELECT msg_partition, msg_offset, msg_time,
    doc ->> 'order_id' AS order_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'order_status' AS order_status,
    TRY_CAST(trim(doc ->> 'order_purchase_timestamp') AS TIMESTAMPTZ) AS order_purchase_timestamp,
    TRY_CAST(trim(doc ->> 'order_approved_at') AS TIMESTAMPTZ) AS order_approved_at,
    TRY_CAST(trim(doc ->> 'order_delivered_carrier_date') AS TIMESTAMPTZ) AS order_delivered_carrier_date,
    TRY_CAST(trim(doc ->> 'order_delivered_customer_date') AS TIMESTAMPTZ) AS order_delivered_customer_date,
    TRY_CAST(trim(doc ->> 'order_estimated_delivery_date') AS TIMESTAMPTZ) AS order_estimated_delivery_date
FROM topic_records
WHERE topic = 'orders' AND order_id IS NOT NULL AND customer_id IS NOT NULL
