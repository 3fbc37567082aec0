SELECT product_id, n_orders, n_updates,
       n_orders * n_updates AS n_pairs,
       n_orders * n_updates
           / (SELECT count(*) FROM sales_orders JOIN product_updates USING (product_id))
           AS pair_share
FROM (SELECT product_id, count(*) AS n_orders FROM sales_orders GROUP BY product_id)
JOIN (SELECT product_id, count(*) AS n_updates FROM product_updates GROUP BY product_id)
USING (product_id)
