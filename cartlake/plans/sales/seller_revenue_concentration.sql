-- uses: sold_items
SELECT seller_id, row_number() OVER ranking AS seller_rank, total::DOUBLE AS revenue,
    total::DOUBLE / (sum(total) OVER ())::DOUBLE AS revenue_share,
    (sum(total) OVER ranking)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT seller_id, round(sum(amount), 2) AS total FROM sold_items GROUP BY seller_id HAVING total > 0)
WINDOW ranking AS (ORDER BY total DESC, seller_id)
