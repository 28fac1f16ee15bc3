SELECT *, first(label) OVER spellings AS usual_label, first(row_count) OVER spellings AS usual_row_count
FROM (
    SELECT column_name, label, count(*) AS row_count
    FROM (
        SELECT 'order_status' AS column_name, order_status AS label FROM lake_orders
        UNION ALL SELECT 'payment_type', payment_type FROM lake_order_payments
        UNION ALL SELECT 'customer_state', customer_state FROM lake_customers
        UNION ALL SELECT 'product_category_name', product_category_name FROM lake_products
        UNION ALL SELECT 'seller_state', seller_state FROM lake_sellers
    )
    GROUP BY ALL
)
WINDOW spellings AS (PARTITION BY column_name, lower(trim(label, ' ')) ORDER BY row_count DESC, label)
QUALIFY label <> usual_label
