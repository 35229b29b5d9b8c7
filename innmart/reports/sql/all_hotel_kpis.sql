WITH described AS (
    SELECT *, coalesce(lead_time, 180) AS days FROM (
        -- include reports/flat_mart
    )
    WHERE has_hotel
)
-- include reports/stacked_kpis
