WITH earners AS (
    SELECT product_id, sum(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold) AS revenue
    FROM sales_orders JOIN products USING (product_id)
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT *,
           row_number() OVER by_revenue AS place,
           sum(revenue) OVER by_revenue AS so_far,
           sum(revenue) OVER () AS total
    FROM earners
    WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place,
       CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C'
       END AS revenue_class
FROM ranked
