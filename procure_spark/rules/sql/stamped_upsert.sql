WITH numbered AS (
    SELECT * REPLACE (coalesce(
        id,
        coalesce(greatest((SELECT max(id) FROM pur_lines), (SELECT max(id) FROM pur_writes)), 0)
            + row_number() OVER (PARTITION BY id ORDER BY write_id)
    ) AS id)
    FROM (SELECT DISTINCT * FROM pur_writes)
)
SELECT * FROM pur_lines ANTI JOIN numbered USING (id)
UNION ALL
SELECT * EXCLUDE (write_id, written_at, stamp_given) REPLACE (if(
    stamp_given AND count(*) OVER (PARTITION BY id) = 1 AND id NOT IN (SELECT id FROM pur_lines),
    last_updated,
    written_at
) AS last_updated)
FROM numbered
QUALIFY write_id = max(write_id) OVER (PARTITION BY id)
