WITH names AS (
    -- include quality/dimension_names
), members AS (
    -- include quality/all_members
), uses AS (
    -- include quality/fact_keys
)
SELECT dim, count(member) AS rows_count, count(used) AS used_members
FROM names LEFT JOIN members USING (dim) LEFT JOIN (SELECT DISTINCT *, true AS used FROM uses) USING (key_column, member)
GROUP BY dim
