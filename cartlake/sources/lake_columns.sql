-- The columns of the six lake tables, with their place in the table.
SELECT topic, unnest(names) AS column_name, unnest(types) AS column_type, generate_subscripts(names, 1) AS place
FROM (
    SELECT 'orders' AS topic, list(column_name) AS names, list(column_type) AS types FROM (DESCRIBE lake_orders)
    UNION ALL SELECT 'order_items', list(column_name), list(column_type) FROM (DESCRIBE lake_order_items)
    UNION ALL SELECT 'order_payments', list(column_name), list(column_type) FROM (DESCRIBE lake_order_payments)
    UNION ALL SELECT 'customers', list(column_name), list(column_type) FROM (DESCRIBE lake_customers)
    UNION ALL SELECT 'products', list(column_name), list(column_type) FROM (DESCRIBE lake_products)
    UNION ALL SELECT 'sellers', list(column_name), list(column_type) FROM (DESCRIBE lake_sellers)
)
