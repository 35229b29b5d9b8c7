hotel, is_canceled, lead_time, arrival_date, arrival_date_year, arrival_date_month, arrival_date_day_of_month,
stays_in_weekend_nights, stays_in_week_nights, total_nights, adults, children, babies, meal, country, market_segment,
distribution_channel, is_repeated_guest, reserved_room_type, assigned_room_type, deposit_type, agent, company,
customer_type, adr, reservation_status, reservation_status_date
