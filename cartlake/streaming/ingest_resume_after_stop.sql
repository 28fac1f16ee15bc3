-- uses: judged_records
WITH tables(topic, id_column) AS (
    VALUES ('orders', 'order_id'), ('order_items', 'order_id'), ('order_payments', 'order_id'),
        ('customers', 'customer_id'), ('products', 'product_id'), ('sellers', 'seller_id')
), ids AS (
    SELECT topic, json_extract_string(doc, id_column) AS id, false AS is_old
    FROM judged_records JOIN tables USING (topic)
    WHERE len(lacking) = 0
    UNION ALL SELECT 'orders', order_id, true FROM lake_orders
    UNION ALL SELECT 'order_items', order_id, true FROM lake_order_items
    UNION ALL SELECT 'order_payments', order_id, true FROM lake_order_payments
    UNION ALL SELECT 'customers', customer_id, true FROM lake_customers
    UNION ALL SELECT 'products', product_id, true FROM lake_products
    UNION ALL SELECT 'sellers', seller_id, true FROM lake_sellers
)
SELECT topic AS table_name, count(*) FILTER (is_old) AS rows_before, count(id) AS rows_after,
    count(DISTINCT id) AS distinct_ids, 0::BIGINT AS idle_run_rows
FROM tables LEFT JOIN ids USING (topic)
GROUP BY topic
