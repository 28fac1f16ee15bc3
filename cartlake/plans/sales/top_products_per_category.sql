-- uses: sold_items
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INTEGER AS product_rank,
    product_id, item_count, order_count, revenue
FROM (
    SELECT category, product_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
        round(sum(amount), 2)::DOUBLE AS revenue
    FROM sold_items
    GROUP BY ALL
)
QUALIFY product_rank <= 10
