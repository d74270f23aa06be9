WITH lines AS (
    SELECT 'PUR' AS domain, id, last_updated FROM pur_lines
    UNION ALL SELECT 'GRN', id, last_updated FROM grn_lines
    UNION ALL SELECT 'ISSUE', id, last_updated FROM issue_lines
), cursors AS (
    SELECT domain, coalesce(last_ts, TIMESTAMP '1970-01-01') AS last_ts,
        coalesce(last_id, 0) AS last_id
    FROM (VALUES ('PUR'), ('GRN'), ('ISSUE')) AS domains(domain)
    LEFT JOIN cursor_ledger USING (domain)
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY last_ts DESC, last_id DESC) = 1
), judged AS (
    SELECT *, last_updated > last_ts OR (last_updated = last_ts AND id > last_id) AS pending,
        last_updated > '1970-01-01' OR (last_updated = '1970-01-01' AND id > 0) AS reachable
    FROM cursors LEFT JOIN lines USING (domain)
)
SELECT domain, last_ts, last_id,
    (SELECT count(*) FROM cursor_ledger AS l WHERE l.domain = judged.domain) AS ledger_records,
    count(*) FILTER (pending) AS pending_rows,
    max(last_updated) FILTER (pending) AS high_ts,
    first(id ORDER BY last_updated DESC, id DESC) FILTER (pending) AS high_id,
    (count(*) FILTER (pending) + 4999) // 5000 AS runs_needed,
    count(id) FILTER (reachable IS NOT TRUE) AS unreachable_rows
FROM judged GROUP BY domain, last_ts, last_id
