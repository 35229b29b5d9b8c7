SELECT label AS distribution_channel, kpi_value AS cancel_pct, bookings FROM (
    -- include streaming/stream_resort_kpis
)
WHERE kpi = 'cancel_by_channel'
ORDER BY cancel_pct DESC NULLS LAST
