-- Each delivered order with its state, its actual and promised days, and its side of the cut-off date.
-- uses: merged_customers, merged_orders
SELECT customer_state,
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
    order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised_days,
    greatest(order_purchase_timestamp, order_delivered_customer_date) < '2023-07-01' AS is_past,
    order_purchase_timestamp >= '2023-07-01' AS is_later
FROM merged_orders LEFT JOIN merged_customers USING (customer_id)
WHERE days IS NOT NULL AND promised_days IS NOT NULL
