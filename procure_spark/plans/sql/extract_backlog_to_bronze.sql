WITH stored AS (
    SELECT last_ts, last_id FROM (
        SELECT true AS recorded, last_ts, last_id FROM cursor_ledger WHERE domain = 'GRN'
        UNION ALL SELECT false, TIMESTAMP '1970-01-01', 0
    )
    ORDER BY recorded DESC, last_ts DESC, last_id DESC LIMIT 1
)
SELECT grn_lines.*
FROM grn_lines JOIN stored ON last_updated > last_ts OR (last_updated = last_ts AND id > last_id)
