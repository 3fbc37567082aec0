WITH ordered AS (
    SELECT list(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold) AS revenues, count(*) AS n
    FROM sales_orders JOIN products USING (product_id)
    WHERE price IS NOT NULL AND num_pieces_sold IS NOT NULL
), wanted AS (
    SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS percentile, list_sort(revenues) AS revenues, n
    FROM ordered
    WHERE n > 0
)
SELECT percentile, CAST(revenues[(percentile * n + 99) // 100] AS DECIMAL(38, 2)) AS revenue
FROM wanted
