"""Idempotent batch jobs. Each is safe to rerun after a success or a failure."""
