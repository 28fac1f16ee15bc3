-- The dated orders of known buyers that were never canceled.
-- uses: merged_orders, merged_customers
SELECT order_id, customer_unique_id, order_purchase_timestamp::DATE AS sales_date
FROM merged_orders JOIN merged_customers USING (customer_id)
WHERE NOT is_canceled AND order_purchase_timestamp IS NOT NULL AND customer_unique_id <> ''
