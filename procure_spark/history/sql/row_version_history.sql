WITH versions AS (
    SELECT * FROM pur_exports
    QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY batch_path DESC) = 1
)
SELECT id, CAST(row_number() OVER line AS INTEGER) AS version_no, last_updated AS valid_from,
    lead(last_updated) OVER line AS valid_to, lead(last_updated) OVER line IS NULL AS is_current,
    order_number, order_quantity, bal_qty, rate, order_value
FROM versions
WINDOW line AS (PARTITION BY id ORDER BY last_updated)
