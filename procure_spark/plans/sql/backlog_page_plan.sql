WITH lines AS (
    SELECT 'PUR' AS domain, id, last_updated FROM pur_lines
    UNION ALL SELECT 'GRN', id, last_updated FROM grn_lines
    UNION ALL SELECT 'ISSUE', id, last_updated FROM issue_lines
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY last_updated, id) AS n
    FROM lines
    WHERE last_updated > '1970-01-01' OR (last_updated = '1970-01-01' AND id > 0)
), pages AS (
    SELECT domain, (n + 99) // 100 AS page_no, arg_max(last_updated, n) AS last_ts,
        arg_max(id, n) AS last_id, count(*) AS record_count
    FROM numbered GROUP BY ALL
)
SELECT domain, page_no, lag(last_ts, 1, TIMESTAMP '1970-01-01') OVER in_order AS from_ts,
    lag(last_id, 1, 0) OVER in_order AS from_id, last_ts, last_id, record_count
FROM pages
WINDOW in_order AS (PARTITION BY domain ORDER BY page_no)
