WITH exports(domain, id, last_updated, batch_path, landed_at, amount) AS (
    SELECT 'PUR', id, last_updated, batch_path, landed_at, order_value FROM pur_exports
    UNION ALL SELECT 'GRN', id, last_updated, batch_path, landed_at, net_amount FROM grn_exports
    UNION ALL SELECT 'ISSUE', id, last_updated, batch_path, landed_at, value FROM issue_exports
)
SELECT domain, strftime(landed_at, '%Y-%m') AS load_month, id, last_updated, batch_path, amount,
    strftime(last_updated, '%Y') AS year, strftime(last_updated, '%m') AS month
FROM exports
QUALIFY row_number() OVER (
    PARTITION BY domain, load_month, id ORDER BY last_updated DESC, batch_path DESC
) = 1
