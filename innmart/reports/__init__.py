"""Dashboard views and exact business reports."""
