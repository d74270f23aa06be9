WITH unreceived AS (
    SELECT department, order_date, DATE '2026-01-01' - CAST(order_date AS DATE) AS age,
        TRY_CAST(regexp_extract(order_value, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
        * TRY_CAST(regexp_extract(exchange_rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS value
    FROM pur_lines AS o
    ANTI JOIN grn_lines AS r
        ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
        AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
)
SELECT department,
    CASE WHEN age > 365 THEN 'older' WHEN age > 90 THEN 'to_365' WHEN age > 30 THEN 'to_90'
        WHEN age <= 30 THEN 'to_30' ELSE 'undated' END AS bucket,
    count(*) AS line_count, coalesce(sum(value), 0) AS open_value, min(order_date) AS oldest_order
FROM unreceived GROUP BY ALL
