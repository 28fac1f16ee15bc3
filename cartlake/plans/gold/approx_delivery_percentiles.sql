-- uses: delivery_days_per_order
SELECT customer_state, len(days) AS delivery_count,
    days[(50 * len(days) + 99) // 100] AS p50_days,
    days[(90 * len(days) + 99) // 100] AS p90_days,
    days[(99 * len(days) + 99) // 100] AS p99_days
FROM (
    SELECT customer_state, list(actual_delivery_days ORDER BY actual_delivery_days) AS days
    FROM delivery_days_per_order
    WHERE actual_delivery_days IS NOT NULL
    GROUP BY customer_state
)
