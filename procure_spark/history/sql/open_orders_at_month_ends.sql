WITH states AS (
    SELECT strftime(first_day, '%Y-%m') AS month, currency_code,
        TRY_CAST(regexp_extract(bal_qty, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS due,
        TRY_CAST(regexp_extract(rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS price
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS m(first_day)
    JOIN pur_exports ON last_updated < first_day + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY first_day, id ORDER BY last_updated DESC, batch_path DESC
    ) = 1
)
SELECT month, currency_code, count(*) AS known_lines, count(*) FILTER (due > 0) AS open_lines,
    coalesce(sum(due * price) FILTER (due > 0), 0) AS open_value
FROM states GROUP BY ALL
