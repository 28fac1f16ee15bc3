-- uses: merged_orders, merged_customers
WITH standing AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS purchased,
        order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date::DATE AS promised
    FROM merged_orders LEFT JOIN merged_customers USING (customer_id)
    WHERE NOT is_canceled AND order_purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT customer_state,
        unnest((SELECT generate_series(min(purchased), max(purchased), INTERVAL 1 DAY) FROM standing))::DATE
            AS backlog_date
    FROM (SELECT DISTINCT customer_state FROM standing)
)
SELECT c.customer_state, backlog_date, count(purchased) AS open_orders,
    count(*) FILTER (promised < backlog_date) AS overdue_orders
FROM calendar c
LEFT JOIN standing s
    ON s.customer_state IS NOT DISTINCT FROM c.customer_state
    AND purchased <= backlog_date AND coalesce(delivered, 'infinity') > backlog_date
GROUP BY ALL
