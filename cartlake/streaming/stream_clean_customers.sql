-- uses: typed_customers
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM typed_customers
