-- The typed booking of every data line, with its file.
WITH lines AS (
    -- include plans/split_lines
), layout AS (
    -- include plans/export_layout
), cells AS (
    SELECT line_id, file_id, layout.*, coalesce(fields[place], '') AS text
    FROM (SELECT *, unnest(range(1, 33)) AS place FROM lines WHERE line_no <> 1 AND NOT is_blank)
    JOIN layout USING (place)
)
-- include plans/converted_cells
