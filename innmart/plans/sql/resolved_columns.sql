hotel AS hotel_code, coalesce(arrival_date, DATE '1900-01-01') AS full_date, market_segment, distribution_channel,
country, customer_type, is_repeated_guest, meal, reserved_room_type, assigned_room_type, deposit_type, agent, company,
is_canceled, lead_time, stays_in_weekend_nights AS stays_weekend_nights, stays_in_week_nights AS stays_week_nights,
total_nights, adults, children, babies, adr, revenue AS est_room_revenue
