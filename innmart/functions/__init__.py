"""Column expressions for the booking rules. None of them depends on ANSI mode or the session time zone."""
