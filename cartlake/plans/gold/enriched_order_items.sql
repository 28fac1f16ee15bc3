SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, order_purchase_timestamp,
    customer_state, coalesce(product_category_name, 'unspecified') AS category, price, freight_value,
    price + freight_value AS gross_value
FROM lake_order_items
JOIN lake_orders USING (order_id)
JOIN lake_customers USING (customer_id)
LEFT JOIN lake_products USING (product_id)
WHERE order_status <> 'canceled'
