WITH movements AS (
    SELECT trim(item_code, ' ') AS item_code, is_receipt, id, CAST(moved_at AS DATE) AS day,
        TRY_CAST(regexp_extract(qty, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS quantity
    FROM (
        SELECT item_code, true AS is_receipt, id, grn_date AS moved_at, challan_qty AS qty
        FROM grn_lines
        UNION ALL SELECT item_code, false, id, issue_date, quantity FROM issue_lines
    )
), days AS (
    SELECT item_code, day, sum(if(is_receipt, quantity, 0)) AS received,
        sum(if(is_receipt, 0, quantity)) AS issued,
        greatest(received, 0) + greatest(-issued, 0) AS came_in
    FROM movements
    WHERE item_code != '' AND quantity IS NOT NULL AND day <= DATE '2026-01-01'
    GROUP BY item_code, day
), layers AS (
    SELECT item_code, day, DATE '2026-01-01' - day AS age,
        least(
            came_in,
            sum(received - issued) OVER (PARTITION BY item_code) + came_in
                - sum(came_in) OVER (PARTITION BY item_code ORDER BY day DESC)
        ) AS left_over
    FROM days
)
SELECT item_code,
    CASE WHEN age <= 30 THEN 'to_30' WHEN age <= 90 THEN 'to_90' WHEN age <= 365 THEN 'to_365'
        ELSE 'older' END AS bucket,
    sum(left_over) AS stock_qty, min(day) AS oldest_receipt
FROM layers
WHERE left_over > 0
GROUP BY ALL
