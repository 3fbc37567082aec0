SELECT sale_date, seller_id,
       count(*) AS n_orders,
       CAST(sum(num_pieces_sold) AS BIGINT) AS total_pieces,
       count(DISTINCT product_id) AS n_products,
       count(*) FILTER (CAST(loaded_at AS DATE) - sale_date >= 3) AS n_late
FROM sales_orders
GROUP BY sale_date, seller_id
