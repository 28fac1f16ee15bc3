-- The revenue KPI over the lake and the topics together.
-- uses: stream_clean_orders, stream_clean_order_items, stream_clean_customers, stream_clean_products
WITH enriched_order_items AS (
    SELECT *, coalesce(product_category_name, 'unspecified') AS category, price + freight_value AS gross_value
    FROM (FROM lake_order_items UNION ALL FROM stream_clean_order_items)
    JOIN (FROM lake_orders UNION ALL FROM stream_clean_orders) USING (order_id)
    JOIN (FROM lake_customers UNION ALL FROM stream_clean_customers) USING (customer_id)
    LEFT JOIN (FROM lake_products UNION ALL FROM stream_clean_products) USING (product_id)
    WHERE order_status <> 'canceled'
)
-- continue with: kpi_revenue_by_state_category
