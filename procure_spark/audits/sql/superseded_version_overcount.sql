WITH exports(domain, id, last_updated, batch_path, dated, currency_code, text) AS (
    SELECT 'PUR', id, last_updated, batch_path, order_date, currency_code, order_value
    FROM (SELECT DISTINCT * FROM pur_exports)
    UNION ALL SELECT 'GRN', id, last_updated, batch_path, grn_date, currency_code, net_amount
    FROM (SELECT DISTINCT * FROM grn_exports)
    UNION ALL SELECT 'ISSUE', id, last_updated, batch_path, issue_date, NULL, value
    FROM (SELECT DISTINCT * FROM issue_exports)
), valued AS (
    SELECT domain, strftime(dated, '%Y-%m') AS month, currency_code,
        TRY_CAST(regexp_extract(text, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS amount,
        row_number() OVER (PARTITION BY domain, id ORDER BY last_updated DESC, batch_path DESC) = 1
            AS is_newest
    FROM exports
)
SELECT domain, month, currency_code, count(*) AS rows_all,
    count(*) FILTER (is_newest) AS rows_current, coalesce(sum(amount), 0) AS amount_all,
    coalesce(sum(amount) FILTER (is_newest), 0) AS amount_current,
    coalesce(sum(amount) FILTER (NOT is_newest), 0) AS overcount
FROM valued GROUP BY ALL
