WITH winners AS (
    SELECT *
    FROM product_updates
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY valid_from DESC, update_id DESC) = 1
)
SELECT product_id, product_name, price, update_id AS last_update_id
FROM winners
WHERE is_removed IS NOT TRUE
UNION ALL
SELECT product_id, product_name, price, NULL
FROM products ANTI JOIN winners USING (product_id)
