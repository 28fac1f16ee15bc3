-- uses: typed_customers
SELECT customer_id, (row_number() OVER sent)::INTEGER AS version, customer_zip_code_prefix, customer_city,
    customer_state, msg_time AS valid_from, lead(msg_time) OVER sent AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address
    FROM typed_customers
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY customer_id ORDER BY msg_time, msg_partition, msg_offset)
)
WINDOW sent AS (PARTITION BY customer_id ORDER BY msg_time, msg_partition, msg_offset)
