WITH too_long AS (
    SELECT intake_id
    FROM (
        UNPIVOT grn_intake ON COLUMNS(* EXCLUDE (intake_id, id, last_updated))
        INTO NAME column_name VALUE text
    )
    WHERE length(text) > 255
), parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(grn_date,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS as_time
    FROM grn_intake ANTI JOIN too_long USING (intake_id)
), offers AS (
    SELECT * EXCLUDE (id, as_time)
        REPLACE (as_time AS grn_date, TIMESTAMP '2026-01-02' AS last_updated)
    FROM parsed WHERE parsed.grn_date IS NULL OR as_time IS NOT NULL
), outdated AS (
    SELECT offers.intake_id
    FROM offers JOIN offers AS later
        USING (grn_date, item_code, grn_number, purchase_order_number, department, cost_project)
    WHERE later.intake_id > offers.intake_id
), written AS (
    SELECT offers.* EXCLUDE (intake_id), coalesce(
        id,
        (SELECT coalesce(max(id), 0) FROM grn_lines)
            + row_number() OVER (PARTITION BY id ORDER BY intake_id)
    ) AS id
    FROM offers ANTI JOIN outdated USING (intake_id)
    LEFT JOIN grn_lines
        USING (grn_date, item_code, grn_number, purchase_order_number, department, cost_project)
)
SELECT * FROM grn_lines ANTI JOIN written USING (id)
UNION ALL BY NAME
SELECT * FROM written
