WITH RECURSIVE uses AS (
    SELECT DISTINCT order_id, bill_raw_text FROM sales_orders WHERE length(bill_raw_text) > 16
), links AS (
    SELECT DISTINCT a.order_id, b.order_id AS linked_id
    FROM uses a JOIN uses b ON a.bill_raw_text = b.bill_raw_text AND a.order_id <> b.order_id
), reach AS (
    SELECT order_id, linked_id FROM links
    UNION
    SELECT reach.order_id, links.linked_id FROM reach JOIN links ON links.order_id = reach.linked_id
)
SELECT order_id, min(linked_id) AS group_id, count(*) AS group_size
FROM reach
GROUP BY order_id
