WITH states(state, landed_before) AS (
    VALUES ('old', TIMESTAMP '2025-07-01'), ('new', TIMESTAMP 'infinity')
), current_orders AS (
    SELECT DISTINCT ON (state, id) * FROM pur_exports JOIN states ON landed_at < landed_before
    ORDER BY last_updated DESC, batch_path DESC
), current_receipts AS (
    SELECT DISTINCT ON (state, id) * FROM grn_exports JOIN states ON landed_at < landed_before
    ORDER BY last_updated DESC, batch_path DESC
), pairs AS (
    SELECT o.state, o.id AS pur_id, r.id AS grn_id,
        {
            pur_order_value: if(row_number() OVER value_group = 1, o.order_value, '0'),
            grn_date: r.grn_date,
            grn_net_amount: r.net_amount
        } AS shown
    FROM current_orders AS o
    LEFT JOIN current_receipts AS r ON o.state = r.state
        AND trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
        AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
    WINDOW value_group AS (
        PARTITION BY o.state, o.order_number, o.item_code ORDER BY r.grn_date NULLS LAST, r.id, o.id
    )
), compared AS (
    SELECT pur_id, grn_id, first(shown) FILTER (state = 'old') AS earlier,
        first(shown) FILTER (state = 'new') AS later
    FROM pairs GROUP BY ALL
)
SELECT pur_id, grn_id,
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    unnest(coalesce(later, earlier))
FROM compared
WHERE earlier IS DISTINCT FROM later
