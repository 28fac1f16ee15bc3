-- uses: typed_products, merged_products
SELECT product_id, arg_max(COLUMNS('^product_[^i]'), recency), max(msg_time) AS updated_at
FROM (
    SELECT *, row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS recency FROM typed_products
    UNION ALL BY NAME SELECT *, 0 AS recency FROM merged_products
)
GROUP BY product_id
