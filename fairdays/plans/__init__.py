"""Idempotent batch jobs that read their input, apply operators and write tables."""
