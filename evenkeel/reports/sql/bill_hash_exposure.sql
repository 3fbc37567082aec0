WITH bills AS (
    SELECT seller_id, order_id % 2 = 0 AS is_even,
           len(regexp_extract_all(bill_raw_text, 'A')) AS n_capitals
    FROM sales_orders
    WHERE bill_raw_text IS NOT NULL
)
SELECT seller_id,
       count(*) FILTER (NOT is_even) AS n_sha256,
       count(*) FILTER (is_even AND n_capitals > 0) AS n_md5,
       count(*) FILTER (is_even AND n_capitals = 0) AS n_plain,
       CAST(coalesce(sum(n_capitals) FILTER (is_even), 0) AS BIGINT) AS md5_rounds,
       n_plain / count(*) AS plain_share
FROM bills
GROUP BY seller_id
