-- uses: distinct_payments, merged_orders
SELECT * EXCLUDE total, total::DOUBLE AS total_value,
    CASE WHEN sum(total) OVER same_month > 0 THEN total::DOUBLE / (sum(total) OVER same_month)::DOUBLE END
        AS value_share
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month, payment_type, count(*) AS payment_count,
        count(*) FILTER (payment_installments > 1) AS installment_payments,
        round(sum(coalesce(exact_value, 0)), 2) AS total
    FROM distinct_payments JOIN merged_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW same_month AS (PARTITION BY sales_month)
