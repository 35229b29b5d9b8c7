SELECT label AS bucket, bookings FROM (
    -- include streaming/stream_resort_kpis
)
WHERE kpi = 'leadtime_buckets'
ORDER BY bookings DESC
