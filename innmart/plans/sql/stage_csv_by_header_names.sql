WITH lines AS (
    -- include plans/split_lines
), layout AS (
    -- include plans/export_layout
), headers AS (
    SELECT file_id, list_transform(arg_min(fields, line_id), lambda name: lower(trim(name, ' '))) AS names
    FROM lines WHERE line_no = 1 GROUP BY file_id
), cells AS (
    SELECT line_id, file_id, layout.*,
           CASE WHEN list_contains(names, column_name) THEN coalesce(fields[list_position(names, column_name)], '') END AS text
    FROM (SELECT *, unnest(range(1, 33)) AS place FROM lines WHERE line_no <> 1 AND NOT is_blank)
    JOIN layout USING (place)
    JOIN headers USING (file_id)
)
-- include plans/converted_cells
