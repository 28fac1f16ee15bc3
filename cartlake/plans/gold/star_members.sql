-- The members of the star schema after its two loads, without their keys, which are open.
-- uses: merged_orders, merged_customers, merged_products, merged_sellers, stream_clean_order_items, judged_records
WITH own_rows AS (
    SELECT 'order' AS dimension, order_id AS member_id, customer_id AS label, 1 AS load FROM merged_orders
    UNION ALL SELECT 'customer', customer_id, customer_state, 1 FROM merged_customers
    UNION ALL SELECT 'product', product_id, product_category_name, 1 FROM merged_products
    UNION ALL SELECT 'seller', seller_id, seller_state, 1 FROM merged_sellers
    UNION ALL (
        SELECT DISTINCT ON (dimension, member_id) dimension, doc ->> (dimension || '_id') AS member_id, doc ->> label, 2
        FROM judged_records
        JOIN (VALUES ('order', 'customer_id'), ('customer', 'customer_state'), ('product', 'product_category_name'),
            ('seller', 'seller_state')) AS labels(dimension, label) ON topic = dimension || 's'
        WHERE len(lacking) = 0
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    )
), facts AS (
    SELECT items.load, price, unnest(['customer', 'product', 'seller']) AS dimension,
        unnest([orders.label, product_id, seller_id]) AS member_id
    FROM (SELECT *, unnest([1, 2]) AS load FROM lake_order_items UNION SELECT *, 2 FROM stream_clean_order_items) items
    ASOF JOIN (FROM own_rows WHERE dimension = 'order') orders
        ON order_id = orders.member_id AND items.load >= orders.load
)
SELECT dimension, member_id, min(load) AS first_load, bool_and(is_fact) AS is_placeholder,
    arg_max_null(label, load) FILTER (NOT is_fact) AS label, count(*) FILTER (is_fact AND load = 2) AS item_count,
    coalesce(round(sum(CASE WHEN load = 2 AND isfinite(price) THEN price::DECIMAL(28, 8) END), 2), 0)::DOUBLE AS revenue
FROM (SELECT *, false AS is_fact FROM own_rows UNION ALL BY NAME SELECT *, true AS is_fact FROM facts)
WHERE dimension <> 'order'
GROUP BY dimension, member_id
