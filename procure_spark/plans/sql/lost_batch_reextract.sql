WITH lines AS (
    SELECT 'PUR' AS domain, id, last_updated, order_value AS amount FROM pur_lines
    UNION ALL SELECT 'GRN', id, last_updated, net_amount FROM grn_lines
    UNION ALL SELECT 'ISSUE', id, last_updated, value FROM issue_lines
), exports AS (
    SELECT 'PUR' AS domain, batch_path, id, last_updated FROM pur_exports
    UNION ALL SELECT 'GRN', batch_path, id, last_updated FROM grn_exports
    UNION ALL SELECT 'ISSUE', batch_path, id, last_updated FROM issue_exports
), ranges AS (
    SELECT *, lag(last_ts, 1, TIMESTAMP '1970-01-01') OVER in_order AS from_ts,
        lag(last_id, 1, 0) OVER in_order AS from_id
    FROM cursor_ledger
    WINDOW in_order AS (PARTITION BY domain ORDER BY last_ts, last_id)
), damaged AS (
    SELECT * FROM ranges AS r
    WHERE record_count > (
        SELECT count(DISTINCT id) FROM exports WHERE domain = r.domain AND batch_path = r.batch_path
    )
)
SELECT l.*, batch_path AS damaged_path,
    NOT EXISTS (
        FROM exports WHERE domain = l.domain AND id = l.id AND last_updated = l.last_updated
    ) AS was_missing
FROM lines AS l JOIN damaged USING (domain)
WHERE (last_updated > from_ts OR (last_updated = from_ts AND id > from_id))
    AND (last_updated < last_ts OR (last_updated = last_ts AND id <= last_id))
