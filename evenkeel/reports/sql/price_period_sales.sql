WITH states AS (
    SELECT product_id, CAST(NULL AS DATE) AS valid_from, TRUE AS is_listed, price
    FROM products
    UNION ALL
    SELECT product_id, valid_from, is_removed IS NOT TRUE, price
    FROM product_updates
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY update_id DESC) = 1
), spans AS (
    SELECT product_id, valid_from, price,
           (SELECT min(later.valid_from)
            FROM states later
            WHERE later.product_id = s.product_id
              AND (s.valid_from IS NULL OR later.valid_from > s.valid_from)
              AND (NOT later.is_listed OR later.price IS DISTINCT FROM s.price)) AS valid_to
    FROM states s
    WHERE is_listed
), periods AS (
    SELECT DISTINCT ON (product_id, valid_to) * FROM spans ORDER BY valid_from NULLS FIRST
)
SELECT product_id, valid_from, valid_to, price,
       count(*) AS n_orders,
       CAST(sum(num_pieces_sold) AS BIGINT) AS total_pieces,
       sum(CAST(price AS DECIMAL(24, 2)) * num_pieces_sold) AS revenue
FROM sales_orders JOIN periods USING (product_id)
WHERE sale_date >= coalesce(valid_from, sale_date) AND (valid_to IS NULL OR sale_date < valid_to)
GROUP BY ALL
