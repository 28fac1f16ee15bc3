-- uses: buyer_orders, distinct_items
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT customer_unique_id,
        ((SELECT max(sales_date) FROM buyer_orders) - max(sales_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count,
        round(sum(coalesce(exact_price, 0)), 2)::DOUBLE AS spend
    FROM buyer_orders LEFT JOIN distinct_items USING (order_id)
    GROUP BY customer_unique_id
)
