WITH valued AS (
    SELECT supplier_code, strftime(grn_date, '%Y-%m') AS month,
        TRY_CAST(regexp_extract(net_amount, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
        * TRY_CAST(regexp_extract(exchange_rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS value
    FROM grn_lines WHERE grn_date IS NOT NULL
), names AS (
    SELECT supplier_code,
        first(supplier_name ORDER BY length(supplier_name) DESC NULLS LAST, supplier_name) AS name
    FROM (
        SELECT supplier_code, supplier_name FROM pur_lines
        UNION ALL SELECT supplier_code, supplier_name FROM grn_lines
    )
    GROUP BY ALL
)
SELECT supplier_code, month, name AS supplier_name, count(*) AS receipt_lines,
    count(*) - count(value) AS unvalued_lines, coalesce(sum(value), 0) AS spend,
    coalesce(sum(sum(value)) OVER (PARTITION BY supplier_code, month[1:4] ORDER BY month), 0)
        AS year_to_date
FROM valued JOIN names USING (supplier_code)
GROUP BY supplier_code, month, name
