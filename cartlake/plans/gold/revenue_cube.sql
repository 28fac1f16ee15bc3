-- uses: enriched_order_items
SELECT ['state_category', 'state', 'category', 'total'][grouping(customer_state, category) + 1] AS grain,
    customer_state, category,
    count(*) AS total_items_sold,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(price) FILTER (NOT isfinite(price)),
        round(sum(TRY_CAST(price AS DECIMAL(30, 8))), 2)::DOUBLE) AS total_item_revenue,
    coalesce(sum(freight_value) FILTER (NOT isfinite(freight_value)),
        round(sum(TRY_CAST(freight_value AS DECIMAL(30, 8))), 2)::DOUBLE) AS total_freight_value,
    coalesce(sum(gross_value) FILTER (NOT isfinite(gross_value)),
        round(sum(TRY_CAST(gross_value AS DECIMAL(30, 8))), 2)::DOUBLE) AS total_gross_revenue
FROM enriched_order_items
GROUP BY CUBE (customer_state, category)
