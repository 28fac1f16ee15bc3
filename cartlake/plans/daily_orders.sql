-- Orders of any status per customer state and purchase date.
-- uses: merged_customers, merged_orders
SELECT customer_state, order_purchase_timestamp::DATE AS sales_date, count(*) AS order_count
FROM merged_orders LEFT JOIN merged_customers USING (customer_id)
WHERE sales_date IS NOT NULL
GROUP BY ALL
