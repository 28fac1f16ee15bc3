SELECT relation, missing_id, count(*) AS row_count
FROM (
    SELECT 'item_order' AS relation, order_id AS missing_id FROM lake_order_items ANTI JOIN lake_orders USING (order_id)
    UNION ALL SELECT 'item_product', product_id FROM lake_order_items ANTI JOIN lake_products USING (product_id)
    UNION ALL SELECT 'item_seller', seller_id FROM lake_order_items ANTI JOIN lake_sellers USING (seller_id)
    UNION ALL SELECT 'payment_order', order_id FROM lake_order_payments ANTI JOIN lake_orders USING (order_id)
    UNION ALL SELECT 'order_customer', customer_id FROM lake_orders ANTI JOIN lake_customers USING (customer_id)
)
GROUP BY ALL
