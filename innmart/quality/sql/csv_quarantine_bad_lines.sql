WITH lines AS (
    -- include plans/split_lines
)
SELECT line_id, file_id, line_no,
       CASE WHEN is_blank THEN 'blank'
            WHEN [lower(trim(field, ' ')) FOR field IN fields[1:2]] = ['hotel', 'is_canceled'] THEN 'repeated_header'
            WHEN len(fields) < 32 THEN 'too_few_fields'
            WHEN len(fields) > 32 THEN 'too_many_fields' END AS reason,
       if(is_blank, 0, len(fields))::INTEGER AS field_count
FROM lines
WHERE line_no <> 1 AND reason IS NOT NULL
