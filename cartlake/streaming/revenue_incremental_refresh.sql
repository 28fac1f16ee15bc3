-- uses: kpi_revenue_by_state_category, refreshed_revenue
SELECT fresh.*,
    CASE WHEN stale.category IS NULL THEN 'inserted' WHEN fresh IS DISTINCT FROM stale THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM refreshed_revenue fresh
LEFT JOIN kpi_revenue_by_state_category stale
    ON fresh.customer_state IS NOT DISTINCT FROM stale.customer_state AND fresh.category = stale.category
