-- uses: sold_items
WITH months AS (
    SELECT category, date_trunc('month', sales_date)::DATE AS sales_month, count(*) AS item_count,
        round(sum(amount), 2) AS total
    FROM sold_items
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.category, t.sales_month, t.item_count, t.total::DOUBLE AS revenue,
    t.total::DOUBLE / m.total::DOUBLE AS month_ratio,
    t.total::DOUBLE / y.total::DOUBLE AS year_ratio,
    (sum(t.total) OVER (PARTITION BY t.category ORDER BY t.sales_month))::DOUBLE AS cumulative_revenue
FROM months t
LEFT JOIN months m ON m.category = t.category AND m.sales_month = t.sales_month - INTERVAL 1 MONTH AND m.total > 0
LEFT JOIN months y ON y.category = t.category AND y.sales_month = t.sales_month - INTERVAL 12 MONTH AND y.total > 0
