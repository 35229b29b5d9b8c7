SELECT
    -- include plans/silver_columns
    , load_ts
FROM (
    -- include plans/conformed
)
