WITH order_lines(pur_id, order_number, item_code, ordered) AS (
    SELECT id, trim(order_number, ' '), trim(item_code, ' '), min(landed_at)
    FROM pur_exports GROUP BY ALL
), receipt_lines(grn_id, order_number, item_code, received) AS (
    SELECT id, trim(purchase_order_number, ' '), trim(item_code, ' '), min(landed_at)
    FROM grn_exports GROUP BY ALL
)
SELECT pur_id, grn_id, order_number, item_code, greatest(ordered, received) AS matched_at,
    received < ordered AS receipt_first
FROM order_lines JOIN receipt_lines USING (order_number, item_code)
WHERE order_number <> '' AND item_code <> ''
