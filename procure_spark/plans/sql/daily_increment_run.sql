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
), pages AS (
    SELECT domain, id, last_updated, count(*) OVER (PARTITION BY domain) AS pending,
        row_number() OVER (PARTITION BY domain ORDER BY last_updated, id) AS n
    FROM lines JOIN cursors USING (domain)
    WHERE last_updated > last_ts OR (last_updated = last_ts AND id > last_id)
    QUALIFY n <= 5000
)
SELECT domain, CASE WHEN count(id) > 0 THEN 'loaded' ELSE 'no_new_data' END AS status,
    count(id) > 0 AS has_new_data, count(id) AS record_count,
    coalesce(arg_max(last_updated, n), any_value(last_ts)) AS last_ts,
    coalesce(arg_max(id, n), any_value(last_id)) AS last_id, count(id) AS silver_rows,
    count(DISTINCT strftime(last_updated, '%Y-%m')) AS silver_partitions,
    coalesce(any_value(pending), 0) - count(id) AS rows_left
FROM cursors LEFT JOIN pages USING (domain)
GROUP BY domain
