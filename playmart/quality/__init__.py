"""Data quality checks for rows that are rejected, dropped or duplicated during loads."""
