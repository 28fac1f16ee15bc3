SELECT order_id, violation, count(*) AS row_count
FROM (
    SELECT order_id,
        order_approved_at < order_purchase_timestamp AS approved_before_purchase,
        order_delivered_carrier_date < order_approved_at AS shipped_before_approved,
        order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_shipped,
        order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
        order_status = 'delivered'
            AND list_count([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date]) < 3
            AS delivered_without_dates
    FROM lake_orders
)
UNPIVOT (is_broken FOR violation IN (COLUMNS(* EXCLUDE order_id)))
WHERE is_broken
GROUP BY ALL
