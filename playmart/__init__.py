"""Playmart: a Spark warehouse and analytics library for music-listening data."""
