WITH most_ordered AS (
    SELECT product_id, count(*) AS cnt
    FROM sales_orders
    GROUP BY product_id
    ORDER BY cnt DESC, product_id NULLS LAST
    LIMIT 1
)
SELECT (SELECT count(*) FROM sales_orders) AS n_orders,
       (SELECT count(*) FROM sellers) AS n_sellers,
       (SELECT count(*) FROM products) AS n_products,
       (SELECT count(DISTINCT product_id) FROM sales_orders) AS n_products_sold,
       (SELECT product_id FROM most_ordered) AS top_product_id,
       (SELECT cnt FROM most_ordered) AS top_product_orders
