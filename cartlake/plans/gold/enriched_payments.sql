SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, customer_id, order_status,
    order_purchase_timestamp, customer_state
FROM lake_order_payments JOIN lake_orders USING (order_id) JOIN lake_customers USING (customer_id)
