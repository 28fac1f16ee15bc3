-- The revenue KPI over a lake that holds every item, order, account and product once.
-- uses: distinct_items, merged_orders, merged_customers, merged_products
WITH enriched_order_items AS (
    SELECT *, coalesce(product_category_name, 'unspecified') AS category, price + freight_value AS gross_value
    FROM distinct_items
    JOIN merged_orders USING (order_id)
    JOIN merged_customers USING (customer_id)
    LEFT JOIN merged_products USING (product_id)
    WHERE NOT is_canceled AND order_status IS NOT NULL
)
-- continue with: kpi_revenue_by_state_category
