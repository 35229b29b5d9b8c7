WITH flat AS (
    -- include reports/flat_mart
)
-- One row per night of each active stay.
SELECT *, full_date + unnest(range(total_nights))::INTEGER AS night FROM flat WHERE is_placed AND is_canceled = 0
