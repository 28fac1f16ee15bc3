-- uses: merged_orders, merged_customers, distinct_items, distinct_payments
SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp, order_delivered_customer_date,
    is_canceled, coalesce(items, 0) AS item_count, coalesce(sellers, 0) AS seller_count,
    coalesce(payments, 0) AS payment_count, item_value, freight_value, paid_value, main_payment_type
FROM merged_orders
LEFT JOIN merged_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
        round(sum(exact_price), 2)::DOUBLE AS item_value, round(sum(exact_freight), 2)::DOUBLE AS freight_value
    FROM distinct_items
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payments, round(sum(exact_value), 2)::DOUBLE AS paid_value,
        first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_type DESC NULLS LAST) AS main_payment_type
    FROM distinct_payments
    GROUP BY order_id
) USING (order_id)
