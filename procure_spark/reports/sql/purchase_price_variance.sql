WITH pairs AS (
    SELECT r.id AS grn_id, o.id AS pur_id, r.currency_code, o.currency_code AS order_currency,
        TRY_CAST(regexp_extract(o.rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS agreed,
        TRY_CAST(regexp_extract(r.rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS billed,
        TRY_CAST(regexp_extract(challan_qty, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS qty
    FROM pur_lines AS o
    JOIN grn_lines AS r
        ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
        AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
    WHERE trim(o.order_number, ' ') <> '' AND trim(o.item_code, ' ') <> ''
    QUALIFY o.id = min(o.id) OVER (PARTITION BY r.id)
)
SELECT grn_id, pur_id, currency_code, CAST(agreed AS DECIMAL(38, 4)) AS order_rate,
    CAST(billed AS DECIMAL(38, 4)) AS receipt_rate, (billed - agreed) * qty AS variance
FROM pairs WHERE currency_code = order_currency AND billed <> agreed
