"""Readers for input tables and raw JSON, and parsers for raw records."""
