-- uses: typed_products
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM typed_products
