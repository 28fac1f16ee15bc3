-- All records, with the required members that each lacks; ingestion accepts those that lack none.
-- uses: topic_records
SELECT topic_records.*, required, [name FOR name IN required IF json_extract_string(doc, name) IS NULL] AS lacking
FROM topic_records
JOIN (VALUES
    ('orders', ['order_id', 'customer_id']),
    ('order_items', ['order_id', 'product_id', 'seller_id']),
    ('order_payments', ['order_id']),
    ('customers', ['customer_id']),
    ('products', ['product_id']),
    ('sellers', ['seller_id'])
) AS rules(topic, required) USING (topic)
