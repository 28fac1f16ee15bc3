-- uses: typed_orders
SELECT msg_partition, msg_offset, order_id, order_purchase_timestamp,
    (max(epoch_us(order_purchase_timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
        - epoch_us(order_purchase_timestamp)) / 1e6 AS seconds_behind,
    row_number() OVER (PARTITION BY msg_partition, order_id ORDER BY msg_offset) > 1 AS seen_before
FROM typed_orders
WHERE order_purchase_timestamp IS NOT NULL
QUALIFY seconds_behind > 3600
