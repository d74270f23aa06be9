WITH stored_cursor AS (
    SELECT last_ts, last_id FROM (
        SELECT true AS recorded, last_ts, last_id FROM cursor_ledger WHERE domain = 'GRN'
        UNION ALL SELECT false, TIMESTAMP '1970-01-01', 0
    )
    ORDER BY recorded DESC, last_ts DESC, last_id DESC LIMIT 1
), pending AS (
    SELECT id FROM grn_lines
    JOIN stored_cursor ON last_updated > last_ts OR (last_updated = last_ts AND id > last_id)
    WHERE last_updated >= '1970-01-01'
), lake AS (
    SELECT * EXCLUDE (batch_path, landed_at) FROM grn_exports
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1
), differing AS (
    SELECT * FROM grn_lines EXCEPT SELECT * FROM lake
), repaired AS (
    SELECT *, id IN (SELECT id FROM differing) AS repaired
    FROM grn_lines ANTI JOIN pending USING (id)
    UNION ALL
    SELECT *, false FROM lake SEMI JOIN pending USING (id)
)
SELECT id, grn_number, challan_qty, net_amount, last_updated,
    strftime(last_updated, '%Y') AS year, strftime(last_updated, '%m') AS month, repaired
FROM repaired
