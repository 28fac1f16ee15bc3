-- uses: sold_items
SELECT d.seller_id, d.sales_date,
    round(sum(amount) FILTER (i.sales_date = d.sales_date), 2)::DOUBLE AS revenue,
    round(sum(amount), 2)::DOUBLE AS revenue_30d,
    count(DISTINCT order_id) AS orders_30d
FROM (SELECT DISTINCT seller_id, sales_date FROM sold_items) d
JOIN sold_items i ON i.seller_id = d.seller_id AND i.sales_date BETWEEN d.sales_date - 29 AND d.sales_date
GROUP BY d.seller_id, d.sales_date
