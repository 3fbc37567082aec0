SELECT seller_id,
       CAST(sum(num_pieces_sold) AS DOUBLE) / nullif(daily_target, 0) / count(num_pieces_sold)
           AS avg_ratio
FROM sales_orders JOIN sellers USING (seller_id)
GROUP BY seller_id, daily_target
