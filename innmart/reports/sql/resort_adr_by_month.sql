SELECT label AS ym, kpi_value AS adr FROM (
    -- include streaming/stream_resort_kpis
)
WHERE kpi = 'adr_month'
