SELECT 'v_fact_booking_resort' AS view_name, count(*) AS row_count FROM (
    -- include reports/resort_bookings
)
UNION ALL SELECT 'v_booking_active_resort', count(*) FROM (
    -- include reports/resort_active_bookings
)
UNION ALL SELECT 'v_kpi_adr_month_resort', count(*) FROM (
    -- include reports/resort_adr_by_month
)
UNION ALL SELECT 'v_kpi_cancel_by_channel_resort', count(*) FROM (
    -- include reports/resort_cancellation_by_channel
)
UNION ALL SELECT 'v_kpi_leadtime_buckets_resort', count(*) FROM (
    -- include reports/resort_lead_time_buckets
)
