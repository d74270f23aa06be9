WITH current_orders AS (
    SELECT * FROM pur_exports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1
), current_receipts AS (
    SELECT * FROM grn_exports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1
)
SELECT o.id AS pur_id, r.id AS grn_id, o.order_number AS pur_order_number,
    o.item_code AS pur_item_code,
    if(row_number() OVER line = 1, o.order_value, '0') AS pur_order_value,
    r.grn_date, r.net_amount AS grn_net_amount
FROM current_orders AS o
LEFT JOIN current_receipts AS r
    ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
    AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
WINDOW line AS (PARTITION BY o.id ORDER BY r.grn_date NULLS LAST, r.id)
