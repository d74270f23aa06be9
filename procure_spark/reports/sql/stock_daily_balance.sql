WITH movements AS (
    SELECT is_receipt, id, trim(item, ' ') AS item_code, moved_at,
        TRY_CAST(regexp_extract(text, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS qty
    FROM (
        SELECT true, id, item_code, grn_date, challan_qty FROM grn_lines
        UNION ALL SELECT false, id, item_code, issue_date, quantity FROM issue_lines
    ) AS pooled(is_receipt, id, item, moved_at, text)
    WHERE item_code <> '' AND moved_at IS NOT NULL
), days AS (
    SELECT item_code, CAST(moved_at AS DATE) AS day,
        coalesce(sum(qty) FILTER (is_receipt), 0) AS received_qty,
        coalesce(sum(qty) FILTER (NOT is_receipt), 0) AS issued_qty
    FROM movements WHERE qty IS NOT NULL GROUP BY ALL
)
SELECT *, sum(received_qty - issued_qty) OVER item AS balance,
    CAST(day - lag(day) OVER item AS INTEGER) AS idle_days
FROM days
WINDOW item AS (PARTITION BY item_code ORDER BY day)
