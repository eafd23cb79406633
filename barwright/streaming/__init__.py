"""Structured Streaming jobs that process deliveries from a file source.

Each job takes a store and a streaming DataFrame and returns the queries it started. Checkpoints
are kept in the store, so calling a job again resumes it.
"""
