WITH counts AS (
    SELECT sale_date, product_id, count(*) AS cnt,
           row_number() OVER (PARTITION BY sale_date ORDER BY count(*) DESC, product_id) <= 100
               AS is_hot
    FROM sales_orders
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY sale_date, product_id
)
SELECT later.sale_date,
       CAST(count(*) FILTER (later.is_hot AND earlier.is_hot IS NOT TRUE) AS INTEGER) AS n_new,
       sum(later.cnt) FILTER (later.is_hot) / sum(later.cnt) AS hot_share,
       coalesce(sum(later.cnt) FILTER (earlier.is_hot), 0) / sum(later.cnt) AS previous_hot_share
FROM counts later
LEFT JOIN counts earlier
  ON earlier.product_id = later.product_id AND earlier.sale_date = later.sale_date - 1
GROUP BY later.sale_date
