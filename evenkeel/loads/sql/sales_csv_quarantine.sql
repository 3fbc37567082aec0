WITH split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END,
                                '')) AS fields
    FROM sales_csv
    WHERE line_no <> 1
), forms AS (
    SELECT *,
           list_transform(fields, lambda f: regexp_extract(f, '^ *([+-]?[0-9]+) *$', 1)) AS numbers,
           regexp_extract(fields[4], '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS day_text
    FROM split
), typed AS (
    SELECT *,
           TRY_CAST(numbers[1] AS BIGINT) AS order_id,
           TRY_CAST(numbers[2] AS BIGINT) AS product_id,
           TRY_CAST(numbers[3] AS BIGINT) AS seller_id,
           CASE WHEN day_text >= '0001' THEN TRY_CAST(day_text AS DATE) END AS sale_date,
           TRY_CAST(numbers[5] AS INTEGER) AS num_pieces_sold
    FROM forms
)
SELECT line_id, file_name, line_no, line_text,
       CASE WHEN replace(line_text, ' ', '') = '' THEN 'blank'
            WHEN len(fields) <> 6 THEN 'field_count'
            WHEN order_id IS NULL THEN 'order_id'
            WHEN product_id IS NULL AND fields[2] IS NOT NULL THEN 'product_id'
            WHEN seller_id IS NULL AND fields[3] IS NOT NULL THEN 'seller_id'
            WHEN sale_date IS NULL AND fields[4] IS NOT NULL THEN 'sale_date'
            WHEN num_pieces_sold IS NULL AND fields[5] IS NOT NULL THEN 'num_pieces_sold'
       END AS reason
FROM typed
WHERE reason IS NOT NULL
