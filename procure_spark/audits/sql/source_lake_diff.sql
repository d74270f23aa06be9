WITH source AS (
    SELECT 'PUR' AS domain, id, last_updated,
        to_json(struct_pack(*COLUMNS(*))) AS content
    FROM pur_lines
    UNION ALL
    SELECT 'GRN' AS domain, id, last_updated,
        to_json(struct_pack(*COLUMNS(*))) AS content
    FROM grn_lines
    UNION ALL
    SELECT 'ISSUE' AS domain, id, last_updated,
        to_json(struct_pack(*COLUMNS(*))) AS content
    FROM issue_lines
), exports AS (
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
), lake AS (
    SELECT DISTINCT ON (domain, id) domain, id, last_updated AS lake_updated, content
    FROM exports ORDER BY last_updated DESC, batch_path DESC
), cursors AS (
    SELECT domain, coalesce(last_ts, TIMESTAMP '1970-01-01') AS last_ts,
        coalesce(last_id, 0) AS last_id
    FROM (VALUES ('PUR'), ('GRN'), ('ISSUE')) AS domains(domain)
    LEFT JOIN cursor_ledger USING (domain)
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY last_ts DESC, last_id DESC) = 1
)
SELECT domain, id,
    CASE WHEN source.content IS NULL THEN 'deleted'
        WHEN last_updated IS NULL OR last_updated < '1970-01-01' THEN 'unreachable'
        WHEN last_updated > last_ts OR (last_updated = last_ts AND id > last_id) THEN 'pending'
        WHEN lake_updated = last_updated THEN 'edited'
        ELSE 'missed' END AS finding,
    last_updated AS source_updated, lake_updated
FROM source FULL JOIN lake USING (domain, id) JOIN cursors USING (domain)
WHERE source.content IS DISTINCT FROM lake.content
