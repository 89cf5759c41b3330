"""Structured Streaming jobs that keep the store and its published tables up to date."""
