-- The different items of orders that were never canceled.
-- uses: distinct_items, merged_orders, merged_products
SELECT order_id, product_id, seller_id, order_purchase_timestamp::DATE AS sales_date,
    coalesce(product_category_name, 'unspecified') AS category, coalesce(exact_price, 0) AS amount
FROM distinct_items JOIN merged_orders USING (order_id) LEFT JOIN merged_products USING (product_id)
WHERE NOT is_canceled
