WITH too_long AS (
    SELECT intake_id
    FROM (
        UNPIVOT grn_intake ON COLUMNS(* EXCLUDE (intake_id, id, last_updated))
        INTO NAME column_name VALUE text
    )
    WHERE length(text) > 255
), parsed AS (
    SELECT *, TRY_CAST(regexp_extract(id, '^ *[+-]?\d+ *$') AS BIGINT) AS as_id,
        TRY_CAST(regexp_extract(grn_date,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS as_date,
        TRY_CAST(regexp_extract(last_updated,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS as_stamp
    FROM grn_intake ANTI JOIN too_long USING (intake_id)
), well_typed AS (
    SELECT * REPLACE (as_id AS id, as_date AS grn_date, as_stamp AS last_updated)
    FROM parsed AS p
    WHERE (p.id IS NULL) = (as_id IS NULL) AND (p.grn_date IS NULL) = (as_date IS NULL)
        AND (p.last_updated IS NULL) = (as_stamp IS NULL)
), free_id AS (
    SELECT * FROM well_typed ANTI JOIN grn_lines USING (id)
    QUALIFY id IS NULL OR intake_id = min(intake_id) OVER (PARTITION BY id)
), clashing AS (
    SELECT free_id.intake_id
    FROM free_id JOIN free_id AS earlier
        USING (grn_date, item_code, grn_number, purchase_order_number, department, cost_project)
    WHERE earlier.intake_id < free_id.intake_id
), free_key AS (
    SELECT * FROM free_id ANTI JOIN clashing USING (intake_id)
    ANTI JOIN grn_lines
        USING (grn_date, item_code, grn_number, purchase_order_number, department, cost_project)
), accepted AS (
    SELECT intake_id, coalesce(last_updated, TIMESTAMP '2026-01-02') AS last_updated, coalesce(
        id,
        coalesce(greatest((SELECT max(id) FROM grn_lines), (SELECT max(id) FROM free_key)), 0)
            + row_number() OVER (PARTITION BY id ORDER BY intake_id)
    ) AS id
    FROM free_key
)
SELECT intake_id,
    CASE WHEN intake_id NOT IN (SELECT intake_id FROM well_typed) THEN 'type'
        WHEN intake_id NOT IN (SELECT intake_id FROM free_id) THEN 'primary_key'
        WHEN accepted.id IS NULL THEN 'natural_key'
        ELSE 'accepted' END AS verdict,
    accepted.id, accepted.last_updated
FROM grn_intake LEFT JOIN accepted USING (intake_id)
