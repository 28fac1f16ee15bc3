SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
    count(copies) AS distinct_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    coalesce(max(copies), 0) AS max_rows_per_key
FROM (
    SELECT unnest(['lake_orders', 'lake_order_items', 'lake_order_payments', 'lake_customers', 'lake_products',
        'lake_sellers']) AS table_name, NULL AS copies, NULL AS versions
    UNION ALL SELECT 'lake_orders', count(*), count(DISTINCT t) FROM lake_orders t GROUP BY order_id
    UNION ALL SELECT 'lake_order_items', count(*), count(DISTINCT t) FROM lake_order_items t
        GROUP BY order_id, order_item_id
    UNION ALL SELECT 'lake_order_payments', count(*), count(DISTINCT t) FROM lake_order_payments t
        GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'lake_customers', count(*), count(DISTINCT t) FROM lake_customers t GROUP BY customer_id
    UNION ALL SELECT 'lake_products', count(*), count(DISTINCT t) FROM lake_products t GROUP BY product_id
    UNION ALL SELECT 'lake_sellers', count(*), count(DISTINCT t) FROM lake_sellers t GROUP BY seller_id
)
GROUP BY table_name
