WITH lines AS (
    SELECT 'PUR' AS domain, id, supplier_code AS supplier, department, cost_project AS cost,
        item_category_code AS category, item_code AS item, order_date AS booked_at,
        order_quantity AS qty, order_value AS amount, exchange_rate AS factor
    FROM pur_lines
    UNION ALL
    SELECT 'GRN', id, supplier_code, department, cost_project, item_ctag_code, item_code, grn_date,
        challan_qty, net_amount, exchange_rate
    FROM grn_lines
    UNION ALL
    SELECT 'ISSUE', id, NULL, department_code, cost_centre_code, item_category_code, item_code,
        issue_date, quantity, value, '1'
    FROM issue_lines
)
SELECT domain, id,
    if(supplier IS NULL, 0, dense_rank() OVER (ORDER BY supplier)) AS supplier_key,
    if(department IS NULL, 0, dense_rank() OVER (ORDER BY department)) AS department_key,
    if(cost IS NULL, 0, dense_rank() OVER (ORDER BY cost)) AS cost_key,
    if(
        category || item IS NULL, 0,
        dense_rank() OVER (ORDER BY category || item IS NULL, category, item)
    ) AS item_key,
    CAST(booked_at AS DATE) AS day,
    TRY_CAST(regexp_extract(qty, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))::DECIMAL(38, 4)
        AS quantity,
    TRY_CAST(regexp_extract(amount, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
        * TRY_CAST(regexp_extract(factor, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
        AS home_value
FROM lines
