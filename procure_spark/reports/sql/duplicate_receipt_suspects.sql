WITH receipts AS (
    SELECT id, trim(purchase_order_number, ' ') AS order_key, trim(item_code, ' ') AS item_key,
        trim(grn_number, ' ') AS number, CAST(grn_date AS DATE) AS day,
        TRY_CAST(regexp_extract(challan_qty, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS qty,
        TRY_CAST(regexp_extract(net_amount, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS amount
    FROM grn_lines
    WHERE order_key <> '' AND item_key <> '' AND number <> '' AND qty > 0 AND amount > 0
)
SELECT later.id, min(earlier.id) AS first_twin_id, count(*) AS twins,
    CAST(amount AS DECIMAL(38, 4)) AS net_amount
FROM receipts AS later JOIN receipts AS earlier USING (order_key, item_key, qty, amount)
WHERE earlier.id < later.id AND earlier.number <> later.number AND abs(earlier.day - later.day) <= 7
GROUP BY ALL
