SELECT intake_id,
    (SELECT coalesce(max(id), 0) FROM grn_lines) + row_number() OVER (ORDER BY intake_id) AS id,
    grn_number
FROM grn_intake
WHERE grn_intake.id IS NULL
