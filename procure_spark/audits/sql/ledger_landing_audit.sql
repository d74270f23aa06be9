WITH exports AS (
    SELECT 'PUR' AS domain, batch_path, id, last_updated FROM pur_exports
    UNION ALL SELECT 'GRN', batch_path, id, last_updated FROM grn_exports
    UNION ALL SELECT 'ISSUE', batch_path, id, last_updated FROM issue_exports
), landed AS (
    SELECT domain, batch_path, count(DISTINCT id) AS ids, max(last_updated) AS landed_ts,
        first(id ORDER BY last_updated DESC, id DESC) AS landed_id
    FROM exports GROUP BY ALL
), recorded AS (
    SELECT DISTINCT ON (domain, batch_path) * FROM cursor_ledger
    WHERE domain IN ('PUR', 'GRN', 'ISSUE') ORDER BY last_ts DESC, last_id DESC
)
SELECT domain, batch_path,
    CASE WHEN record_count IS NULL THEN 'unrecorded' WHEN ids IS NULL THEN 'lost'
        ELSE 'mismatch' END AS finding,
    record_count, last_ts, last_id, coalesce(ids, 0) AS landed_count, landed_ts, landed_id
FROM landed FULL JOIN recorded USING (domain, batch_path)
WHERE (record_count = ids AND last_ts = landed_ts AND last_id = landed_id) IS NOT TRUE
