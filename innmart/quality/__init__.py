"""Data quality checks for delivered files, staged rows and the star schema, in place of database constraints."""
