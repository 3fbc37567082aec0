WITH ranges AS (
    SELECT seller_id, product_id, count(*) OVER (PARTITION BY seller_id) AS n_products
    FROM sales_orders
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY seller_id, product_id
)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b,
       count(*) AS n_shared,
       a.n_products + b.n_products - n_shared AS n_either,
       n_shared / n_either AS overlap
FROM ranges a JOIN ranges b ON a.product_id = b.product_id AND a.seller_id < b.seller_id
GROUP BY a.seller_id, b.seller_id, a.n_products, b.n_products
