WITH lines AS (
    SELECT is_order, trim(number, ' ') AS order_number, trim(item, ' ') AS item_code, grn_date,
        TRY_CAST(regexp_extract(text, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS qty
    FROM (
        SELECT false, purchase_order_number, item_code, challan_qty, grn_date FROM grn_lines
        UNION ALL SELECT true, order_number, item_code, order_quantity, NULL FROM pur_lines
    ) AS both_sides(is_order, number, item, text, grn_date)
)
SELECT order_number, item_code,
    count(*) FILTER (is_order) AS order_lines,
    coalesce(sum(qty) FILTER (is_order), 0) AS ordered_qty,
    count(*) FILTER (NOT is_order) AS receipt_lines,
    coalesce(sum(qty) FILTER (NOT is_order), 0) AS received_qty,
    min(grn_date) AS first_receipt, max(grn_date) AS last_receipt,
    CASE WHEN receipt_lines = 0 THEN 'unreceived' WHEN received_qty < ordered_qty THEN 'short'
        WHEN received_qty = ordered_qty THEN 'complete' ELSE 'over' END AS status
FROM lines WHERE order_number <> '' AND item_code <> ''
GROUP BY order_number, item_code
HAVING order_lines > 0
