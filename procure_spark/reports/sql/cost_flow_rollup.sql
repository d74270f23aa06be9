WITH lines AS (
    SELECT domain, department_code, cost_code,
        TRY_CAST(regexp_extract(amount, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            * TRY_CAST(regexp_extract(rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS value
    FROM (
        SELECT 'PUR', department, cost_project, order_value, exchange_rate FROM pur_lines
        UNION ALL SELECT 'GRN', department, cost_project, net_amount, exchange_rate FROM grn_lines
        UNION ALL SELECT 'ISSUE', department_code, cost_centre_code, value, '1' FROM issue_lines
    ) AS pooled(domain, department_code, cost_code, amount, rate)
)
SELECT CASE grouping(department_code, cost_code) WHEN 0 THEN 'cost' WHEN 1 THEN 'department'
        ELSE 'total' END AS level,
    department_code, cost_code, count(*) AS line_count,
    coalesce(sum(value) FILTER (domain = 'PUR'), 0) AS ordered_value,
    coalesce(sum(value) FILTER (domain = 'GRN'), 0) AS received_value,
    coalesce(sum(value) FILTER (domain = 'ISSUE'), 0) AS issued_value
FROM lines GROUP BY ROLLUP (department_code, cost_code)
