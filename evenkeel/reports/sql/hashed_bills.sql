SELECT order_id,
       CASE WHEN bill_raw_text IS NULL THEN NULL
            WHEN order_id % 2 <> 0 THEN sha256(bill_raw_text)
            ELSE list_reduce(list_prepend(bill_raw_text, regexp_extract_all(bill_raw_text, 'A')),
                             lambda digest, letter: md5(digest))
       END AS hashed_bill
FROM sales_orders
