WITH names AS (
    -- include quality/dimension_names
), members AS (
    -- include quality/all_members
), uses AS (
    SELECT *, true AS used FROM (
        -- include quality/fact_keys
    )
)
SELECT key_column, count(member) FILTER (natural_key IS NULL) AS orphans,
       count(DISTINCT member) FILTER (natural_key IS NULL) AS missing_members,
       count(used) - count(member) AS null_keys
FROM names LEFT JOIN uses USING (key_column) LEFT JOIN members USING (dim, member)
GROUP BY key_column
