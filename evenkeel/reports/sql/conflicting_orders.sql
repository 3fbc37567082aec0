-- Wrapping a value in a list makes DISTINCT count null as a value.
SELECT order_id,
       count(*) AS n_rows,
       count(DISTINCT (product_id, seller_id, sale_date, num_pieces_sold, bill_raw_text))
           AS n_versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
           CASE WHEN count(DISTINCT [seller_id]) > 1 THEN 'seller_id' END,
           CASE WHEN count(DISTINCT [sale_date]) > 1 THEN 'sale_date' END,
           CASE WHEN count(DISTINCT [num_pieces_sold]) > 1 THEN 'num_pieces_sold' END,
           CASE WHEN count(DISTINCT [bill_raw_text]) > 1 THEN 'bill_raw_text' END
       ) AS changed_columns
FROM sales_orders
GROUP BY order_id
HAVING n_versions > 1
