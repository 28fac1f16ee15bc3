-- uses: promised_orders
SELECT customer_state, suggested_days, count(*) FILTER (is_past) AS past_orders,
    count(*) FILTER (is_later) AS later_orders,
    avg(promised_days) FILTER (is_later) AS avg_promised_days,
    avg((days <= promised_days)::INTEGER) FILTER (is_later) AS promised_on_time_share,
    avg((days <= suggested_days)::INTEGER) FILTER (is_later) AS suggested_on_time_share
FROM promised_orders
JOIN (
    SELECT customer_state AS state, list(days ORDER BY days)[(95 * count(*) + 99) // 100]::INTEGER AS suggested_days
    FROM promised_orders
    WHERE is_past
    GROUP BY customer_state
) ON customer_state IS NOT DISTINCT FROM state
GROUP BY ALL
