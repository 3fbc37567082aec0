SELECT product_id,
       count(*) AS n_rows,
       CAST(sum(num_pieces_sold) AS BIGINT) AS total_pieces,
       1 AS n_files
FROM sales_orders
GROUP BY product_id
