-- uses: distinct_items, merged_orders, merged_customers, merged_sellers
SELECT seller_state, customer_state, count(*) AS shipment_count,
    avg(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE) AS avg_delivery_days,
    avg((order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)::INTEGER) AS delayed_share,
    sum(freight)::DOUBLE / count(*) AS avg_freight
FROM (SELECT order_id, seller_id, sum(coalesce(exact_freight, 0)) AS freight FROM distinct_items GROUP BY ALL)
JOIN merged_orders USING (order_id)
LEFT JOIN merged_customers USING (customer_id)
LEFT JOIN merged_sellers USING (seller_id)
WHERE list_count([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date]) = 3
GROUP BY ALL
