-- Every delivered line with its unquoted fields.
SELECT *,
       list_transform(
           regexp_extract_all(CASE WHEN line_no = 1 THEN regexp_replace(record, '^\x{FEFF}', '') ELSE record END || ',' || chr(10),
                              '"(?:[^"\n]|"")*(?:"[^,]*,|,\n)|[^,\n]*,'),
           lambda token: CASE WHEN starts_with(token, '"')
                              THEN replace(regexp_extract(token, '^"((?:[^"\n]|"")*)(?:"[^,]*,|,\n)$', 1), '""', '"')
                              ELSE token[:-2] END
       ) AS fields
FROM (
    SELECT *, regexp_replace(raw_line, '\r$', '') AS record, regexp_full_match(raw_line, '[[:space:]\x{85}\p{Z}]*') AS is_blank
    FROM export_lines
)
