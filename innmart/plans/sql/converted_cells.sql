-- One typed booking per line of `cells`, which holds a line's text for each row of the export layout.
SELECT file_id,
       v[1] AS hotel,
       v[2]::SMALLINT AS is_canceled,
       v[3]::INTEGER AS lead_time,
       v[4]::INTEGER AS arrival_date_year,
       v[5] AS arrival_date_month,
       v[6]::SMALLINT AS arrival_date_week_number,
       v[7]::SMALLINT AS arrival_date_day_of_month,
       v[8]::SMALLINT AS stays_in_weekend_nights,
       v[9]::SMALLINT AS stays_in_week_nights,
       v[10]::SMALLINT AS adults,
       v[11]::SMALLINT AS children,
       v[12]::SMALLINT AS babies,
       v[13] AS meal,
       v[14] AS country,
       v[15] AS market_segment,
       v[16] AS distribution_channel,
       v[17]::SMALLINT AS is_repeated_guest,
       v[18]::SMALLINT AS previous_cancellations,
       v[19]::SMALLINT AS previous_bookings_not_canceled,
       v[20] AS reserved_room_type,
       v[21] AS assigned_room_type,
       v[22]::SMALLINT AS booking_changes,
       v[23] AS deposit_type,
       v[24]::BIGINT AS agent,
       v[25]::BIGINT AS company,
       v[26]::INTEGER AS days_in_waiting_list,
       v[27] AS customer_type,
       v[28]::DECIMAL(10,4) AS adr,
       v[29]::SMALLINT AS required_car_parking_spaces,
       v[30]::SMALLINT AS total_of_special_requests,
       v[31] AS reservation_status,
       v[32] AS reservation_status_date
FROM (
    SELECT file_id, list(value ORDER BY place) AS v
    FROM (
        SELECT *,
               CASE WHEN kind = 'free_text' THEN regexp_extract(text, '^ *([+-]?[0-9]+)', 1)
                    ELSE regexp_extract(text, '^ *([+-]?([0-9]*\.[0-9]+|[0-9]+))', 1) END AS numeral,
               CASE WHEN numeral = '' THEN 0
                    WHEN regexp_matches(numeral, '^[+-]?0*[1-9][0-9]{12}') THEN if(numeral[1] = '-', -1, 1) * 1000000000000
                    ELSE regexp_replace(numeral, '(\.[0-9]{5})[0-9]*', '\1')::DECIMAL(24,5) END AS number,
               CASE WHEN text IS NULL OR text IN ('NULL', '\N') THEN if(kind = 'flag', '0', NULL)
                    WHEN kind = 'text' THEN left(text, high::INTEGER)
                    WHEN kind = 'free_text' AND lower(trim(text, ' ')) IN ('', 'na', 'n/a', 'nan', 'null') THEN NULL
                    WHEN kind = 'free_text' AND number < 0 THEN '255'
                    WHEN kind = 'rate' THEN least(greatest(round(number, 4), low), high)::VARCHAR
                    ELSE least(greatest(round(number), low), high)::BIGINT::VARCHAR END AS value
        FROM cells
    )
    GROUP BY line_id, file_id
)
