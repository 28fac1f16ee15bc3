-- uses: sold_items, stream_clean_orders, stream_clean_order_items
WITH stale AS (
    SELECT sales_date, count(*), count(DISTINCT order_id), round(sum(amount), 2)::DOUBLE
    FROM sold_items
    WHERE sales_date IS NOT NULL
    GROUP BY sales_date
), fresh AS (
    SELECT sales_date, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
        round(sum(coalesce(TRY_CAST(price AS DECIMAL(30, 8)), 0)), 2)::DOUBLE AS item_revenue
    FROM (FROM lake_order_items UNION FROM stream_clean_order_items)
    JOIN (
        SELECT order_id, max(order_purchase_timestamp)::DATE AS sales_date
        FROM (FROM lake_orders UNION ALL FROM stream_clean_orders)
        GROUP BY order_id
        HAVING sales_date IS NOT NULL AND count(*) FILTER (order_status = 'canceled') = 0
    ) USING (order_id)
    GROUP BY sales_date
), changed AS (
    (FROM fresh EXCEPT FROM stale) UNION ALL (FROM stale EXCEPT FROM fresh)
)
SELECT *, date_trunc('month', sales_date) IN (SELECT date_trunc('month', sales_date) FROM changed) AS month_rewritten
FROM fresh
