-- uses: stream_clean_order_items
SELECT DISTINCT * FROM stream_clean_order_items
