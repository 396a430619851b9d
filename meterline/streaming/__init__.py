"""Structured Streaming versions of cleaning and the demand aggregates."""
