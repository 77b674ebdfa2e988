"""Structured Streaming versions of the per-user IP and location jobs."""
