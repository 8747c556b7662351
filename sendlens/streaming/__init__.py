"""Structured Streaming jobs that keep the current tables up to date."""
