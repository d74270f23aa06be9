SELECT id, order_value, bal_qty, last_updated, batch_path,
    strftime(last_updated, '%Y') AS year, strftime(last_updated, '%m') AS month,
    CASE WHEN min(landed_at) OVER line >= '2025-01-01' THEN 'inserted'
        WHEN max(landed_at) OVER line < '2025-01-01' THEN 'untouched'
        WHEN landed_at >= '2025-01-01' THEN 'updated'
        ELSE 'stale' END AS action
FROM pur_exports
WINDOW line AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, batch_path DESC) = 1
