SELECT meal, reserved_room_type, assigned_room_type, deposit_type, agent, company FROM staged_bookings GROUP BY ALL
