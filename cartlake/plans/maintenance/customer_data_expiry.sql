WITH accounts AS (
    FROM lake_customers
    LEFT JOIN (SELECT customer_id, max(order_purchase_timestamp) AS last_purchase FROM lake_orders GROUP BY 1)
        USING (customer_id)
), protected AS (
    SELECT customer_id FROM accounts
    WHERE customer_unique_id <> ''
        AND customer_unique_id IN (SELECT customer_unique_id FROM accounts WHERE last_purchase >= '2023-01-01')
)
SELECT * REPLACE (
    CASE WHEN NOT is_expired THEN customer_unique_id END AS customer_unique_id,
    CASE WHEN NOT is_expired THEN customer_zip_code_prefix END AS customer_zip_code_prefix,
    CASE WHEN NOT is_expired THEN customer_city END AS customer_city
)
FROM (
    SELECT *, coalesce(last_purchase < '2023-01-01', false) AND customer_id NOT IN (FROM protected) AS is_expired
    FROM accounts
)
