-- uses: typed_orders
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM typed_orders
