WITH stored AS (
    SELECT last_ts, last_id FROM (
        SELECT true AS recorded, last_ts, last_id FROM cursor_ledger WHERE domain = 'PUR'
        UNION ALL SELECT false, TIMESTAMP '1970-01-01', 0
    )
    ORDER BY recorded DESC, last_ts DESC, last_id DESC LIMIT 1
)
SELECT id, order_number, order_value, last_updated,
    strftime(last_updated, '%Y') AS year, strftime(last_updated, '%m') AS month,
    CAST(1 AS BIGINT) AS bronze_copies
FROM pur_lines JOIN stored ON last_updated > last_ts OR (last_updated = last_ts AND id > last_id)
