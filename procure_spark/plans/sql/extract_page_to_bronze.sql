WITH lines AS (
    SELECT 'PUR' AS domain, id, last_updated, item_name FROM pur_lines
    UNION ALL SELECT 'GRN', id, last_updated, item_name FROM grn_lines
    UNION ALL SELECT 'ISSUE', id, last_updated, item_name FROM issue_lines
), cursors AS (
    SELECT domain, coalesce(last_ts, TIMESTAMP '1970-01-01') AS last_ts,
        coalesce(last_id, 0) AS last_id
    FROM (VALUES ('PUR'), ('GRN'), ('ISSUE')) AS domains(domain)
    LEFT JOIN cursor_ledger USING (domain)
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY last_ts DESC, last_id DESC) = 1
), pages AS (
    SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY last_updated, id) AS position,
        id, last_updated, item_name
    FROM lines JOIN cursors USING (domain)
    WHERE last_updated > last_ts OR (last_updated = last_ts AND id > last_id)
    QUALIFY position <= 100
)
SELECT *, arg_max(last_updated, position) OVER page AS last_ts,
    arg_max(id, position) OVER page AS last_id, count(*) OVER page AS record_count
FROM pages
WINDOW page AS (PARTITION BY domain)
