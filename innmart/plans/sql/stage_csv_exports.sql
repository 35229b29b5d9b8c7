SELECT * EXCLUDE (file_id) FROM (
    -- include plans/staged_by_file
)
