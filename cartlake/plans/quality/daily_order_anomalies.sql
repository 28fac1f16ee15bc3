-- uses: weekday_history
SELECT customer_state, sales_date, order_count, usual_orders,
    (order_count - usual_orders)
        / greatest(1.4826 * list_median([abs(n - usual_orders) FOR n IN earlier]), sqrt(usual_orders), 1) AS deviation
FROM (SELECT *, list_median(earlier) AS usual_orders FROM weekday_history WHERE len(earlier) = 8)
WHERE abs(deviation) > 3.5
