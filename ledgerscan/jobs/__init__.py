"""Idempotent batch jobs, each taking input and output locations."""
