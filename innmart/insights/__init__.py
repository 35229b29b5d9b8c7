"""Estimates, samples and statistical models over staged bookings."""
