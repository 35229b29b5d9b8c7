"""A hotel booking warehouse on Spark that loads CSV exports into a validated star schema and reports on it."""
