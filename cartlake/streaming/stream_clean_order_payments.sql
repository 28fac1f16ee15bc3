-- uses: typed_order_payments
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM typed_order_payments
