WITH winning_orders AS (
    SELECT DISTINCT ON (order_id) *, customer_id IN (SELECT customer_id FROM lake_customers) AS is_kept
    FROM lake_orders
    ORDER BY list_count([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date]) DESC, COLUMNS(*) DESC NULLS LAST
), winners AS (
    SELECT 'orders' AS table_name, order_id AS record_id, order_status AS label FROM winning_orders WHERE is_kept
    UNION ALL (SELECT DISTINCT ON (customer_id) 'customers', customer_id, customer_state
        FROM lake_customers ORDER BY COLUMNS('.') DESC NULLS LAST)
    UNION ALL (SELECT DISTINCT ON (product_id) 'products', product_id, product_category_name
        FROM lake_products ORDER BY COLUMNS('.') DESC NULLS LAST)
    UNION ALL (SELECT DISTINCT ON (seller_id) 'sellers', seller_id, seller_state
        FROM lake_sellers ORDER BY COLUMNS('.') DESC NULLS LAST)
    UNION ALL SELECT unnest(['order_items', 'order_payments']), order_id, NULL FROM winning_orders WHERE is_kept
), records AS (
    SELECT table_name, record_id, count(*) AS all_rows, count(DISTINCT content) AS versions,
        CASE WHEN table_name IN ('order_items', 'order_payments') THEN versions ELSE 1 END AS standing
    FROM (
        SELECT 'orders' AS table_name, order_id AS record_id, to_json(lake_orders) AS content FROM lake_orders
        UNION ALL SELECT 'order_items', order_id, to_json(lake_order_items) FROM lake_order_items
        UNION ALL SELECT 'order_payments', order_id, to_json(lake_order_payments) FROM lake_order_payments
        UNION ALL SELECT 'customers', customer_id, to_json(lake_customers) FROM lake_customers
        UNION ALL SELECT 'products', product_id, to_json(lake_products) FROM lake_products
        UNION ALL SELECT 'sellers', seller_id, to_json(lake_sellers) FROM lake_sellers
    )
    GROUP BY table_name, record_id
)
SELECT table_name, record_id, all_rows - versions AS copy_rows, versions - standing AS superseded_rows,
    CASE WHEN winners.record_id IS NULL THEN standing ELSE 0 END AS orphan_rows, standing - orphan_rows AS kept_rows,
    label AS kept_label
FROM records LEFT JOIN winners USING (table_name, record_id)
