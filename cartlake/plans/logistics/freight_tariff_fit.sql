-- uses: distinct_items, merged_orders, merged_customers, merged_products
SELECT customer_state, count(*) AS item_count,
    CASE WHEN count(DISTINCT kg) > 1 THEN regr_intercept(freight_value, kg) END AS base_fee,
    CASE WHEN count(DISTINCT kg) > 1 THEN regr_slope(freight_value, kg) END AS fee_per_kg,
    CASE WHEN count(DISTINCT kg) > 1 AND count(DISTINCT freight_value) > 1 THEN regr_r2(freight_value, kg) END
        AS r_squared
FROM distinct_items
JOIN merged_orders USING (order_id)
JOIN merged_customers USING (customer_id)
JOIN (SELECT product_id, product_weight_g, product_weight_g / 1000 AS kg FROM merged_products) USING (product_id)
WHERE isfinite(freight_value) AND freight_value > 0 AND isfinite(kg) AND product_weight_g > 0
GROUP BY customer_state
