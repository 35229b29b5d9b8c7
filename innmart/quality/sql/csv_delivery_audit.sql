WITH lines AS (
    -- include plans/split_lines
), layout AS (
    -- include plans/export_layout
), files AS (
    SELECT file_id, coalesce(list(record ORDER BY record) FILTER (line_no <> 1 AND NOT is_blank), []) AS content,
           bool_or(line_no = 1 AND [lower(trim(name, ' ')) FOR name IN fields]
                                   = (SELECT list(column_name ORDER BY place) FROM layout)) AS header_ok
    FROM lines
    GROUP BY file_id
)
SELECT file_id, len(content) AS data_lines, header_ok,
       if(len(content) > 0, nullif(min(file_id) OVER (PARTITION BY content), file_id), NULL) AS copy_of
FROM files
