SELECT booking_attr_key AS stored_key, * EXCLUDE (booking_attr_key, load_ts) FROM mart_booking_attr
UNION ALL
SELECT NULL, * FROM (
    -- include plans/build_dim_booking_attr
    EXCEPT SELECT * EXCLUDE (booking_attr_key, load_ts) FROM mart_booking_attr
)
