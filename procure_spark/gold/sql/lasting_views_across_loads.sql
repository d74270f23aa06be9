WITH loads(load_no, landed_before) AS (
    VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP 'infinity')
), pur AS (
    SELECT DISTINCT * FROM pur_exports JOIN loads ON landed_at < landed_before
), grn AS (
    SELECT DISTINCT * FROM grn_exports JOIN loads ON landed_at < landed_before
), issue AS (
    SELECT DISTINCT * FROM issue_exports JOIN loads ON landed_at < landed_before
), mentions(load_no, kind, category, category_name, code, name) AS (
    SELECT load_no, 'supplier', '', '', supplier_code, supplier_name FROM pur
    UNION SELECT load_no, 'supplier', '', '', supplier_code, supplier_name FROM grn
    UNION SELECT load_no, 'department', '', '', department, department_name FROM pur
    UNION SELECT load_no, 'department', '', '', department, department_name FROM grn
    UNION SELECT load_no, 'department', '', '', department_code, department_name FROM issue
    UNION SELECT load_no, 'cost', '', '', cost_project, cost_project_name FROM pur
    UNION SELECT load_no, 'cost', '', '', cost_project, cost_project_name FROM grn
    UNION SELECT load_no, 'cost', '', '', cost_centre_code, cost_name FROM issue
    UNION SELECT load_no, 'item', item_ctag_code, item_ctag_name, item_code, item_name FROM grn
    UNION SELECT load_no, 'item', item_category_code, item_category_name, item_code, item_name
    FROM (FROM pur UNION ALL BY NAME FROM issue)
), entries AS (
    SELECT DISTINCT ON (load_no, kind, category, code) * FROM mentions
    WHERE category IS NOT NULL AND code IS NOT NULL
    ORDER BY length(category_name) DESC NULLS LAST, length(name) DESC NULLS LAST
), shown AS (
    SELECT load_no, 'pur_order_daily_main' AS view_name FROM pur
    UNION ALL SELECT load_no, 'grn_daily_main' FROM grn
    UNION ALL SELECT load_no, 'issue_daily_main' FROM issue
    UNION ALL BY NAME SELECT load_no, kind || '_master_main' AS view_name, name FROM entries
    UNION ALL BY NAME
    SELECT pur.load_no, 'pur_grn' AS view_name, grn_date, grn_number
    FROM pur LEFT JOIN grn ON pur.load_no = grn.load_no
        AND trim(order_number, ' ') = trim(purchase_order_number, ' ')
        AND trim(pur.item_code, ' ') = trim(grn.item_code, ' ')
), views AS (
    SELECT load_no, unnest([
        'pur_order_daily_main', 'grn_daily_main', 'issue_daily_main', 'supplier_master_main',
        'department_master_main', 'cost_master_main', 'item_master_main', 'pur_grn'
    ]) AS view_name
    FROM loads
)
SELECT load_no, view_name, count(shown.load_no) AS row_count,
    if(view_name LIKE '%master%', coalesce(sum(length(name)), 0), NULL)::BIGINT AS name_length,
    max(grn_date) AS last_receipt,
    if(view_name = 'pur_grn', count(DISTINCT grn_number), NULL) AS receipt_numbers
FROM views LEFT JOIN shown USING (load_no, view_name)
GROUP BY load_no, view_name
