WITH exports AS (
    SELECT 'PUR' AS domain, id, last_updated, batch_path,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_path, landed_at)))) AS content
    FROM pur_exports
    UNION ALL
    SELECT 'GRN' AS domain, id, last_updated, batch_path,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_path, landed_at)))) AS content
    FROM grn_exports
    UNION ALL
    SELECT 'ISSUE' AS domain, id, last_updated, batch_path,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_path, landed_at)))) AS content
    FROM issue_exports
), copies AS (
    SELECT *, first(batch_path) OVER version AS original_path,
        first(content) OVER version AS original_content
    FROM (SELECT DISTINCT * FROM exports)
    WINDOW version AS (PARTITION BY domain, id, last_updated ORDER BY batch_path)
)
SELECT domain, batch_path, count(DISTINCT id) AS batch_rows,
    count(*) FILTER (batch_path > original_path) AS replayed_rows,
    count(*) FILTER (batch_path > original_path AND content <> original_content) AS differing_rows,
    min(original_path) FILTER (batch_path > original_path) AS first_original_path
FROM copies GROUP BY ALL
HAVING replayed_rows > 0
