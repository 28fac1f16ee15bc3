-- The accepted order item records, typed.
-- uses: topic_records
SELECT msg_partition, msg_offset, msg_time,
    doc ->> 'order_id' AS order_id,
    TRY_CAST(regexp_extract(doc ->> 'order_item_id', '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS order_item_id,
    doc ->> 'product_id' AS product_id,
    doc ->> 'seller_id' AS seller_id,
    TRY_CAST(trim(doc ->> 'shipping_limit_date') AS TIMESTAMPTZ) AS shipping_limit_date,
    TRY_CAST(doc ->> 'price' AS DOUBLE) AS price,
    TRY_CAST(doc ->> 'freight_value' AS DOUBLE) AS freight_value
FROM topic_records
WHERE topic = 'order_items' AND order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
