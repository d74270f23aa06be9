WITH pairs AS (
    SELECT o.id AS pur_id, o.order_number, o.item_code, r.id AS grn_id,
        TRY_CAST(regexp_extract(r.net_amount, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS amount,
        row_number() OVER (PARTITION BY r.id ORDER BY o.id) > 1 AS is_repeat
    FROM pur_lines AS o
    LEFT JOIN grn_lines AS r
        ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
        AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
    WHERE o.order_number IS NOT NULL AND o.item_code IS NOT NULL
)
SELECT trim(order_number, ' ') AS order_number, trim(item_code, ' ') AS item_code,
    count(DISTINCT pur_id) AS order_lines, count(DISTINCT grn_id) AS receipt_lines,
    count(*) AS joined_rows,
    count(DISTINCT pur_id) - count(DISTINCT (pairs.order_number, pairs.item_code))
        AS lines_losing_value,
    coalesce(sum(amount) FILTER (is_repeat), 0) AS repeated_amount
FROM pairs GROUP BY 1, 2
HAVING order_lines > 1
