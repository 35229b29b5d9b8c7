WITH lines AS (
    -- include plans/split_lines
), layout AS (
    -- include plans/export_layout
), cells AS (
    SELECT line_id, layout.*, fields[place] AS text,
           regexp_extract(text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))', 1) AS numeral,
           TRY_CAST(regexp_replace(numeral, '(\.[0-9]{5})[0-9]*', '\1') AS DECIMAL(24,5)) AS number
    FROM (SELECT *, unnest(range(1, 33)) AS place FROM lines WHERE line_no <> 1 AND NOT is_blank)
    JOIN layout USING (place)
    WHERE kind <> 'free_text'
)
SELECT column_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN text IN ('NULL', '\N') THEN if(kind = 'flag', 'null_to_zero', NULL)
            WHEN kind = 'text' THEN if(length(text) > high, 'truncated', NULL)
            WHEN numeral = '' THEN 'not_a_number'
            WHEN number IS NULL OR if(kind = 'rate', round(number, 4), round(number)) NOT BETWEEN low AND high THEN 'clamped'
            WHEN trim(text, ' ') <> numeral THEN 'trailing_text'
            WHEN length(rtrim(split_part(numeral, '.', 2), '0')) > if(kind = 'rate', 4, 0) THEN 'rounded' END AS warning,
       count(*) AS fields, min(line_id) AS first_line_id
FROM cells
WHERE warning IS NOT NULL
GROUP BY column_name, warning
