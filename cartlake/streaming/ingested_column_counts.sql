-- Rows and non-null values per column of the tables that ingestion writes.
-- uses: lake_columns, stream_clean_orders, stream_clean_order_items, stream_clean_order_payments
-- uses: stream_clean_customers, stream_clean_products, stream_clean_sellers
SELECT topic AS table_name, column_name, count(typed) AS row_count,
    count(json_extract_string(typed, column_name)) AS non_null_count
FROM lake_columns
LEFT JOIN (
    SELECT 'orders' AS topic, to_json(t) AS typed FROM stream_clean_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM stream_clean_order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM stream_clean_order_payments t
    UNION ALL SELECT 'customers', to_json(t) FROM stream_clean_customers t
    UNION ALL SELECT 'products', to_json(t) FROM stream_clean_products t
    UNION ALL SELECT 'sellers', to_json(t) FROM stream_clean_sellers t
) USING (topic)
GROUP BY ALL
