"""Idempotent batch jobs that compose operators and read from and write to a store."""
