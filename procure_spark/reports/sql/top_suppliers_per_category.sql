WITH lines AS (
    SELECT item_category_code, supplier_code,
        TRY_CAST(regexp_extract(order_value, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
        * TRY_CAST(regexp_extract(exchange_rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS value
    FROM pur_lines WHERE item_category_code IS NOT NULL AND supplier_code IS NOT NULL
)
SELECT item_category_code,
    CAST(row_number() OVER (
        PARTITION BY item_category_code ORDER BY sum(value) DESC, supplier_code
    ) AS INTEGER) AS position,
    supplier_code, sum(value) AS ordered_value, count(*) AS order_lines,
    CAST(sum(value) AS DOUBLE) / sum(sum(value)) OVER (PARTITION BY item_category_code) AS share
FROM lines WHERE value > 0
GROUP BY item_category_code, supplier_code
QUALIFY position <= 5
