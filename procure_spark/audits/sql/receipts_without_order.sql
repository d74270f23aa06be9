SELECT id, purchase_order_number, item_code, supplier_code, net_amount,
    CASE WHEN purchase_order_number IS NULL OR item_code IS NULL THEN 'no_key'
        WHEN trim(purchase_order_number, ' ') IN (SELECT trim(order_number, ' ') FROM pur_lines)
            THEN 'item_not_on_order'
        ELSE 'unknown_order' END AS reason
FROM grn_lines AS r
ANTI JOIN pur_lines AS o
    ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
    AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
