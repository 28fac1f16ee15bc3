-- uses: customer_address_history, merged_customers, typed_orders
SELECT checkouts.*, version, customer_zip_code_prefix, customer_city, customer_state, is_current
FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM typed_orders) AS checkouts
LEFT JOIN (
    FROM customer_address_history
    UNION ALL BY NAME
    SELECT *, 0 AS version, TIMESTAMPTZ '-infinity' AS valid_from, valid_to IS NULL AS is_current
    FROM merged_customers
    LEFT JOIN (SELECT customer_id, min(valid_from) AS valid_to FROM customer_address_history GROUP BY 1)
        USING (customer_id)
) AS history
    ON history.customer_id = checkouts.customer_id
    AND order_purchase_timestamp >= valid_from
    AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
WHERE order_purchase_timestamp IS NOT NULL
