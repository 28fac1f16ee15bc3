-- uses: typed_order_payments
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, payment_type,
    count(*) AS payment_count,
    round(sum(TRY_CAST(payment_value AS DECIMAL(30, 8))), 2)::DOUBLE AS total_payment_value,
    max(payment_value) FILTER (isfinite(payment_value)) AS max_payment_value
FROM (
    SELECT *, to_timestamp((floor(epoch(msg_time) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM typed_order_payments
)
GROUP BY ALL
