WITH RECURSIVE movements AS (
    SELECT is_receipt, id, trim(item, ' ') AS item_code, moved_at,
        TRY_CAST(regexp_extract(rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS price,
        TRY_CAST(regexp_extract(exchange_rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS fx,
        TRY_CAST(regexp_extract(text, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS qty
    FROM (
        SELECT true, id, item_code, grn_date, challan_qty, rate, exchange_rate FROM grn_lines
        UNION ALL SELECT false, id, item_code, issue_date, quantity, NULL, NULL FROM issue_lines
    ) AS pooled(is_receipt, id, item, moved_at, text, rate, exchange_rate)
    WHERE item_code <> '' AND moved_at IS NOT NULL
), days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY day) AS step
    FROM (
        SELECT item_code, CAST(moved_at AS DATE) AS day,
            coalesce(sum(qty) FILTER (is_receipt), 0) AS received,
            sum(CAST(qty AS DOUBLE) * price * fx) AS paid,
            coalesce(sum(qty) FILTER (NOT is_receipt), 0) AS issued
        FROM movements WHERE qty > 0 AND (NOT is_receipt OR (price > 0 AND fx > 0)) GROUP BY ALL
    )
), closing(item_code, step, day, stock_qty, average_cost) AS (
    SELECT item_code, step - 1, day, CAST(0 AS DECIMAL(38, 4)), CAST(NULL AS DOUBLE)
    FROM days WHERE step = 1
    UNION ALL
    SELECT d.item_code, d.step, d.day, greatest(stock_qty + received - issued, 0),
        CASE WHEN received = 0 THEN average_cost
            ELSE (stock_qty * coalesce(average_cost, 0) + paid) / (stock_qty + received) END
    FROM closing AS c JOIN days AS d ON d.item_code = c.item_code AND d.step = c.step + 1
)
SELECT * EXCLUDE (step) FROM closing WHERE step > 0
