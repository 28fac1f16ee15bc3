-- uses: kpi_revenue_by_state_category, deduplicated_revenue
SELECT coalesce(r.customer_state, d.customer_state) AS customer_state, coalesce(r.category, d.category) AS category,
    coalesce(r.total_items_sold, 0) AS reported_items, coalesce(d.total_items_sold, 0) AS deduplicated_items,
    r.total_gross_revenue AS reported_revenue, d.total_gross_revenue AS deduplicated_revenue
FROM kpi_revenue_by_state_category r
FULL JOIN deduplicated_revenue d ON r.customer_state IS NOT DISTINCT FROM d.customer_state AND r.category = d.category
