WITH lists AS (
    SELECT request_id, CASE WHEN json_valid(payload) THEN payload -> '$.processes' END AS list
    FROM run_requests
), entries AS (
    SELECT request_id, list, unnest(range(CAST(json_array_length(list) AS BIGINT))) AS index
    FROM lists WHERE json_type(list) = 'ARRAY'
), named AS (
    SELECT request_id, index, list ->> ('$[' || index || '].process') AS process FROM entries
)
SELECT request_id, CAST(coalesce(index + 1, 0) AS INTEGER) AS position,
    CASE WHEN process IN ('GRN', 'PUR', 'ISSUE') THEN process END AS domain,
    CASE WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
        WHEN index IS NULL THEN 'empty'
        WHEN domain IS NULL THEN 'invalid_process'
        ELSE 'accepted' END AS status
FROM lists LEFT JOIN named USING (request_id)
