-- uses: distinct_items, distinct_payments
SELECT order_id, due::DOUBLE AS amount_due, paid::DOUBLE AS amount_paid, (paid - due)::DOUBLE AS difference,
    CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment' WHEN paid > due THEN 'overpaid'
        ELSE 'underpaid' END AS finding
FROM (
    SELECT order_id, round(sum(coalesce(exact_price, 0) + coalesce(exact_freight, 0)), 2) AS due
    FROM distinct_items
    GROUP BY order_id
)
FULL JOIN (SELECT order_id, round(sum(coalesce(exact_value, 0)), 2) AS paid FROM distinct_payments GROUP BY order_id)
    USING (order_id)
WHERE due IS DISTINCT FROM paid
