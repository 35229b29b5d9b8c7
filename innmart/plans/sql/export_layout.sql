-- The fields of an export in order, with the range of a number or the length of a text.
SELECT * FROM (VALUES
    (1, 'hotel', 'text', 0, 30),
    (2, 'is_canceled', 'flag', 0, 255),
    (3, 'lead_time', 'integer', 0, 65535),
    (4, 'arrival_date_year', 'integer', 0, 65535),
    (5, 'arrival_date_month', 'text', 0, 15),
    (6, 'arrival_date_week_number', 'integer', 0, 255),
    (7, 'arrival_date_day_of_month', 'integer', 0, 255),
    (8, 'stays_in_weekend_nights', 'integer', 0, 255),
    (9, 'stays_in_week_nights', 'integer', 0, 255),
    (10, 'adults', 'integer', 0, 255),
    (11, 'children', 'free_text', 0, 255),
    (12, 'babies', 'integer', 0, 255),
    (13, 'meal', 'text', 0, 20),
    (14, 'country', 'text', 0, 10),
    (15, 'market_segment', 'text', 0, 50),
    (16, 'distribution_channel', 'text', 0, 50),
    (17, 'is_repeated_guest', 'flag', 0, 255),
    (18, 'previous_cancellations', 'integer', 0, 255),
    (19, 'previous_bookings_not_canceled', 'integer', 0, 255),
    (20, 'reserved_room_type', 'text', 0, 5),
    (21, 'assigned_room_type', 'text', 0, 5),
    (22, 'booking_changes', 'integer', 0, 255),
    (23, 'deposit_type', 'text', 0, 20),
    (24, 'agent', 'integer', 0, 4294967295),
    (25, 'company', 'integer', 0, 4294967295),
    (26, 'days_in_waiting_list', 'integer', 0, 65535),
    (27, 'customer_type', 'text', 0, 30),
    (28, 'adr', 'rate', -999999.9999, 999999.9999),
    (29, 'required_car_parking_spaces', 'integer', 0, 255),
    (30, 'total_of_special_requests', 'integer', 0, 255),
    (31, 'reservation_status', 'text', 0, 20),
    (32, 'reservation_status_date', 'text', 0, 10)
) layout(place, column_name, kind, low, high)
