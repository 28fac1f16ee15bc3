SELECT order_id, customer_id, customer_state,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS actual_delivery_days,
    (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS estimated_delivery_days,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS delay_days,
    (delay_days > 0)::INTEGER AS is_delayed
FROM lake_orders JOIN lake_customers USING (customer_id)
WHERE order_status = 'delivered' AND delay_days IS NOT NULL
