-- uses: topic_records
SELECT doc ->> 'seller_id' AS seller_id,
    doc ->> 'seller_zip_code_prefix' AS seller_zip_code_prefix,
    doc ->> 'seller_city' AS seller_city,
    doc ->> 'seller_state' AS seller_state
FROM topic_records
WHERE topic = 'sellers' AND seller_id IS NOT NULL
