WITH orders AS (
    SELECT trim(order_number, ' ') AS order_number, trim(item_code, ' ') AS item_code,
        TRY_CAST(
            regexp_extract(COLUMNS(['order_quantity', 'bal_qty']), '^ *-?\d{1,12}(\.\d{1,4})? *$')
            AS DECIMAL(19, 4)
        )
    FROM pur_lines
), ordered AS (
    SELECT order_number, item_code, sum(order_quantity) AS ordered_qty,
        sum(bal_qty) AS stated_balance
    FROM orders WHERE order_number != '' AND item_code != ''
    GROUP BY ALL HAVING count(order_quantity + bal_qty) = count(*)
), receipts AS (
    SELECT trim(purchase_order_number, ' ') AS order_number, trim(item_code, ' ') AS item_code, id,
        TRY_CAST(regexp_extract(challan_qty, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS qty
    FROM grn_lines
), compared AS (
    SELECT order_number, item_code, ordered_qty, coalesce(sum(qty), 0) AS received_qty,
        stated_balance
    FROM ordered LEFT JOIN receipts USING (order_number, item_code)
    GROUP BY ALL HAVING count(qty) = count(id)
)
SELECT *, greatest(ordered_qty - received_qty, 0) AS due_qty
FROM compared
WHERE due_qty != stated_balance
