-- uses: typed_orders
SELECT order_id, promised_date,
    ((SELECT max(msg_time)::DATE FROM typed_orders) - promised_date)::INTEGER AS days_overdue,
    last_seen
FROM (
    SELECT order_id, max(order_estimated_delivery_date)::DATE AS promised_date, max(msg_time) AS last_seen
    FROM typed_orders
    GROUP BY order_id
    HAVING count(*) FILTER (order_delivered_customer_date IS NOT NULL OR order_status IN ('delivered', 'canceled')) = 0
)
WHERE promised_date < (SELECT max(msg_time)::DATE FROM typed_orders)
