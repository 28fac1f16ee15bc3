-- The accepted product records, typed.
-- uses: topic_records
SELECT msg_partition, msg_offset, msg_time,
    doc ->> 'product_id' AS product_id,
    doc ->> 'product_category_name' AS product_category_name,
    TRY_CAST(doc ->> 'product_name_lenght' AS DOUBLE) AS product_name_lenght,
    TRY_CAST(doc ->> 'product_description_lenght' AS DOUBLE) AS product_description_lenght,
    TRY_CAST(doc ->> 'product_photos_qty' AS DOUBLE) AS product_photos_qty,
    TRY_CAST(doc ->> 'product_weight_g' AS DOUBLE) AS product_weight_g,
    TRY_CAST(doc ->> 'product_length_cm' AS DOUBLE) AS product_length_cm,
    TRY_CAST(doc ->> 'product_height_cm' AS DOUBLE) AS product_height_cm,
    TRY_CAST(doc ->> 'product_width_cm' AS DOUBLE) AS product_width_cm
FROM topic_records
WHERE topic = 'products' AND product_id IS NOT NULL
