SELECT * EXCLUDE (hotel_code) FROM (
    -- include reports/all_hotel_kpis
)
WHERE hotel_code = 'Resort Hotel'
