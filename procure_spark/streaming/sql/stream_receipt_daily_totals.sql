WITH current_receipts AS (
    SELECT CAST(grn_date AS DATE) AS day, currency_code,
        TRY_CAST(regexp_extract(net_amount, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS amount
    FROM grn_exports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1
)
SELECT day, currency_code, count(*) AS receipt_lines, coalesce(sum(amount), 0) AS net_total
FROM current_receipts GROUP BY ALL
