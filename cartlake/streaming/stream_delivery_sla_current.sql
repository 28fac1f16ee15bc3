-- uses: typed_orders, stream_clean_customers
WITH delivery_days_per_order AS (
    SELECT customer_state,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS actual_delivery_days,
        order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS estimated_delivery_days,
        order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay_days
    FROM (
        FROM typed_orders
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
        ) = 1
    )
    JOIN (
        SELECT customer_id, max(customer_state) AS customer_state
        FROM (FROM lake_customers UNION ALL FROM stream_clean_customers)
        GROUP BY customer_id
    ) USING (customer_id)
    WHERE order_status = 'delivered' AND delay_days IS NOT NULL
)
-- continue with: kpi_delivery_sla_by_state
