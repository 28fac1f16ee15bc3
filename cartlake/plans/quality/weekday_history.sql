-- Every state and date, zeros included, with the orders on the same weekday of up to eight weeks before.
-- uses: daily_orders
SELECT states.customer_state, days.sales_date, coalesce(counted.order_count, 0) AS order_count,
    list(coalesce(counted.order_count, 0)) OVER (
        PARTITION BY states.customer_state, dayofweek(days.sales_date) ORDER BY days.sales_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS earlier
FROM (SELECT DISTINCT customer_state FROM daily_orders) AS states
JOIN (
    SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM daily_orders
) AS days ON true
LEFT JOIN daily_orders AS counted
    ON counted.customer_state IS NOT DISTINCT FROM states.customer_state AND counted.sales_date = days.sales_date
