WITH names AS (
    -- include quality/dimension_names
), members AS (
    -- include quality/all_members
)
SELECT dim, count(copies) AS duplicate_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM names LEFT JOIN (SELECT dim, count(*) AS copies FROM members GROUP BY dim, natural_key HAVING copies > 1) USING (dim)
GROUP BY dim
