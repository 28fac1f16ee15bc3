-- uses: distinct_items, merged_orders, merged_sellers
SELECT seller_id, seller_state,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (is_canceled) AS canceled_orders,
    coalesce(round(sum(exact_price) FILTER (NOT is_canceled), 2), 0)::DOUBLE AS revenue,
    count(DISTINCT order_id) FILTER (NOT is_canceled AND order_delivered_carrier_date > shipping_limit_date)
        AS late_handovers,
    count(DISTINCT order_id)
        FILTER (NOT is_canceled AND order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
        AS late_deliveries
FROM distinct_items JOIN merged_orders USING (order_id) LEFT JOIN merged_sellers USING (seller_id)
GROUP BY ALL
