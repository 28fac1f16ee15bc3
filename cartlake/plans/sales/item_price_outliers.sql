-- uses: distinct_items
SELECT order_id, order_item_id, product_id, seller_id, price, median_price, product_items
FROM distinct_items
JOIN (
    SELECT product_id, len(prices) AS product_items,
        (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price
    FROM (
        SELECT product_id, list(price ORDER BY price) AS prices FROM distinct_items WHERE isfinite(price) GROUP BY ALL
    )
) USING (product_id)
WHERE isfinite(price) AND product_items >= 5 AND median_price > 0
    AND (price > 4 * median_price OR price < median_price / 4)
