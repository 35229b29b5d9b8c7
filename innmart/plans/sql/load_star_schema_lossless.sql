SELECT psa_row_id,
    -- include plans/resolved_columns
FROM (
    -- include plans/conformed
)
