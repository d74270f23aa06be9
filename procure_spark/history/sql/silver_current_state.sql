SELECT * EXCLUDE (batch_path, landed_at),
    count(DISTINCT last_updated) OVER (PARTITION BY id) AS versions
FROM grn_exports
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1
