WITH silver AS (
    SELECT strftime(last_updated, '%Y') AS year, strftime(last_updated, '%m') AS month,
        TRY_CAST(regexp_extract(value, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS amount,
        row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1 AS kept
    FROM (SELECT DISTINCT * FROM issue_exports)
)
SELECT year, month, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    coalesce(sum(amount), 0) AS value_before, coalesce(sum(amount) FILTER (kept), 0) AS value_after
FROM silver GROUP BY ALL
