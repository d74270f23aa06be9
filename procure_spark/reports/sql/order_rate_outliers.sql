WITH lines AS (
    SELECT id, trim(item_code, ' ') AS item_code,
        TRY_CAST(regexp_extract(rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
        * TRY_CAST(regexp_extract(exchange_rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS home_rate
    FROM pur_lines WHERE trim(item_code, ' ') <> '' AND home_rate > 0
), items AS (
    SELECT item_code, list(home_rate ORDER BY home_rate)[(count(*) + 1) // 2] AS median_rate,
        count(*) AS item_lines
    FROM lines GROUP BY ALL
)
SELECT * FROM lines JOIN items USING (item_code)
WHERE item_lines >= 5 AND (home_rate > 3 * median_rate OR 3 * home_rate < median_rate)
