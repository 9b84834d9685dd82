"""Structured Streaming jobs over the review table and the delivered lines."""
