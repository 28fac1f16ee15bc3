-- Every row of the lake and the topics as text, with its natural key.
-- uses: stream_clean_orders, stream_clean_order_items, stream_clean_order_payments
-- uses: stream_clean_customers, stream_clean_products, stream_clean_sellers
SELECT 'orders' AS table_name, json_array(order_id) AS key,
    json_array(*COLUMNS(* EXCLUDE arriving)) AS version, arriving
FROM (SELECT *, false AS arriving FROM lake_orders UNION ALL SELECT *, true FROM stream_clean_orders)
UNION ALL
SELECT 'order_items' AS table_name, json_array(order_id, order_item_id) AS key,
    json_array(*COLUMNS(* EXCLUDE arriving)) AS version, arriving
FROM (SELECT *, false AS arriving FROM lake_order_items UNION ALL SELECT *, true FROM stream_clean_order_items)
UNION ALL
SELECT 'order_payments' AS table_name, json_array(order_id, payment_sequential) AS key,
    json_array(*COLUMNS(* EXCLUDE arriving)) AS version, arriving
FROM (SELECT *, false AS arriving FROM lake_order_payments UNION ALL SELECT *, true FROM stream_clean_order_payments)
UNION ALL
SELECT 'customers' AS table_name, json_array(customer_id) AS key,
    json_array(*COLUMNS(* EXCLUDE arriving)) AS version, arriving
FROM (SELECT *, false AS arriving FROM lake_customers UNION ALL SELECT *, true FROM stream_clean_customers)
UNION ALL
SELECT 'products' AS table_name, json_array(product_id) AS key,
    json_array(*COLUMNS(* EXCLUDE arriving)) AS version, arriving
FROM (SELECT *, false AS arriving FROM lake_products UNION ALL SELECT *, true FROM stream_clean_products)
UNION ALL
SELECT 'sellers' AS table_name, json_array(seller_id) AS key,
    json_array(*COLUMNS(* EXCLUDE arriving)) AS version, arriving
FROM (SELECT *, false AS arriving FROM lake_sellers UNION ALL SELECT *, true FROM stream_clean_sellers)
