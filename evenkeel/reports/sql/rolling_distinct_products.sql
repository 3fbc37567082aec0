WITH sold AS (
    SELECT DISTINCT sale_date, product_id
    FROM sales_orders
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
), debuts AS (
    SELECT min(sale_date) AS first_day FROM sold GROUP BY product_id
)
SELECT d.sale_date,
       (SELECT count(DISTINCT product_id) FROM sold s
        WHERE s.sale_date BETWEEN d.sale_date - 6 AND d.sale_date) AS products_7d,
       (SELECT count(*) FROM debuts WHERE first_day = d.sale_date) AS new_products,
       (SELECT count(*) FROM debuts WHERE first_day <= d.sale_date) AS products_so_far
FROM (SELECT DISTINCT sale_date FROM sold) d
