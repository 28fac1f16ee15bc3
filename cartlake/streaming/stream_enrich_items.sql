-- uses: typed_order_items, merged_products, merged_sellers
SELECT msg_partition, msg_offset, order_id, i.product_id, i.seller_id,
    coalesce(product_category_name, 'unspecified') AS category,
    seller_state,
    p.product_id IS NOT NULL AS product_known,
    s.seller_id IS NOT NULL AS seller_known,
    price + freight_value AS gross_value
FROM typed_order_items i
LEFT JOIN merged_products p ON i.product_id = p.product_id
LEFT JOIN merged_sellers s ON i.seller_id = s.seller_id
