-- uses: distinct_payments, merged_orders
SELECT (sales_month + to_months(number::INTEGER))::DATE AS due_month, payment_type,
    sum(CASE WHEN number IS NULL THEN length ELSE 1 END)::BIGINT AS installment_count,
    sum(coalesce(cents // length + (number = 0)::INTEGER * (cents % length), cents)) / 100 AS amount_due,
    sum(CASE WHEN number > 0 THEN cents // length ELSE 0 END) / 100 AS from_earlier_months
FROM (
    SELECT date_trunc('month', order_purchase_timestamp) AS sales_month, payment_type,
        round(100 * payment_value::DECIMAL(28, 8))::BIGINT AS cents, greatest(payment_installments, 1) AS length,
        unnest(CASE WHEN length - 1 <= date_diff('month', sales_month::DATE, DATE '9999-12-01') THEN range(length)
            ELSE [NULL] END) AS number
    FROM distinct_payments JOIN merged_orders USING (order_id)
    WHERE isfinite(payment_value) AND payment_value > 0 AND NOT is_canceled AND order_purchase_timestamp IS NOT NULL
)
GROUP BY ALL
