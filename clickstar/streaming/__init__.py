"""Structured Streaming jobs: the star-schema load and live traffic counts."""
