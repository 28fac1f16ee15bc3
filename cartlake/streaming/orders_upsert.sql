-- uses: typed_orders
(
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_time),
        CASE WHEN order_id IN (SELECT order_id FROM lake_orders) THEN 'updated' ELSE 'inserted' END AS origin
    FROM typed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
) UNION ALL (
    SELECT *, 'lake'
    FROM lake_orders
    WHERE order_id NOT IN (SELECT order_id FROM typed_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY list_count([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                order_delivered_customer_date, order_estimated_delivery_date]) DESC,
            customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
            order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
            order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST
    ) = 1
)
