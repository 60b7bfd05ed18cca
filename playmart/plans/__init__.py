"""Batch jobs that build and maintain the staging, star and derived tables."""
