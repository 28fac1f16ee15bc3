-- uses: typed_orders
SELECT order_id,
    (row_number() OVER sent)::INTEGER AS change_number,
    lag(order_status) OVER sent AS from_status,
    order_status AS to_status,
    msg_time AS changed_at,
    (epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER sent) / 1e6 AS seconds_in_previous
FROM (
    SELECT * FROM typed_orders
    WHERE order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY msg_time, msg_partition, msg_offset)
)
WINDOW sent AS (PARTITION BY order_id ORDER BY msg_time, msg_partition, msg_offset)
