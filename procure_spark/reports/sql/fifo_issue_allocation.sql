WITH movements AS (
    SELECT is_receipt, id, trim(item, ' ') AS item_code, moved_at,
        TRY_CAST(regexp_extract(text, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS qty
    FROM (
        SELECT true, id, item_code, grn_date, challan_qty FROM grn_lines
        UNION ALL SELECT false, id, item_code, issue_date, quantity FROM issue_lines
    ) AS pooled(is_receipt, id, item, moved_at, text)
    WHERE item_code <> '' AND moved_at IS NOT NULL
), spans AS (
    SELECT *, sum(qty) OVER queue - qty AS low, sum(qty) OVER queue AS high
    FROM movements WHERE qty > 0
    WINDOW queue AS (PARTITION BY item_code, is_receipt ORDER BY moved_at, id)
), covered AS (
    SELECT i.id AS issue_id, r.id AS grn_id, i.item_code,
        least(i.high, r.high) - greatest(i.low, r.low) AS allocated_qty
    FROM spans AS i
    JOIN spans AS r ON r.item_code = i.item_code AND r.low < i.high AND i.low < r.high
    WHERE r.is_receipt AND NOT i.is_receipt
)
SELECT * FROM covered
UNION ALL
SELECT id, NULL, spans.item_code, qty - coalesce(sum(allocated_qty), 0) AS lacking
FROM spans LEFT JOIN covered ON issue_id = id
WHERE NOT is_receipt
GROUP BY id, spans.item_code, qty
HAVING lacking > 0
