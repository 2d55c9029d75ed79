"""Structured Streaming jobs, each the live twin of a batch job."""
