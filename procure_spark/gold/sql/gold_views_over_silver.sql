WITH pairs AS (
    SELECT o.*, r.grn_date, r.grn_number, r.net_amount,
        row_number() OVER (
            PARTITION BY o.order_number, o.item_code
            ORDER BY r.grn_date NULLS LAST, r.id, o.id, o.last_updated DESC, r.last_updated DESC,
                o.batch_path DESC, r.batch_path DESC
        ) AS place
    FROM (SELECT DISTINCT * FROM pur_exports) AS o
    LEFT JOIN (SELECT DISTINCT * FROM grn_exports) AS r
        ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
        AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
)
SELECT order_date AS pur_order_date, item_category_code, item_code AS pur_item_code,
    order_number AS pur_order_number, supplier_code, supplier_name, department, department_name,
    cost_project, cost_project_name, rate, if(place = 1, order_value, '0') AS pur_order_value,
    grn_date, grn_number, net_amount AS grn_net_amount
FROM pairs
