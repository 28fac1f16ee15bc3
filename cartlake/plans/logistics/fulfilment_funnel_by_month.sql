-- uses: merged_orders
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
    count(*) AS placed_orders,
    count(order_approved_at) AS approved_orders,
    count(order_delivered_carrier_date) AS shipped_orders,
    count(order_delivered_customer_date) AS delivered_orders,
    count(*) FILTER (is_canceled) AS canceled_orders,
    avg(approval) FILTER (approval >= 0) / 3.6e9 AS avg_approval_hours,
    avg(handling) FILTER (handling >= 0) / 3.6e9 AS avg_handling_hours,
    avg(transit) FILTER (transit >= 0) / 3.6e9 AS avg_transit_hours
FROM (
    SELECT *,
        epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS approval,
        epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS handling,
        epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS transit
    FROM merged_orders
)
GROUP BY ALL
