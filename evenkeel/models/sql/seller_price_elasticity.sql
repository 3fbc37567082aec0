WITH points AS (
    SELECT seller_id, price, ln(price) AS x, ln(num_pieces_sold) AS y
    FROM sales_orders JOIN products USING (product_id)
    WHERE seller_id IS NOT NULL AND num_pieces_sold > 0 AND price > 0
)
SELECT seller_id,
       count(*) AS n_orders,
       CASE WHEN count(DISTINCT price) > 1 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN count(DISTINCT price) > 1 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY seller_id
