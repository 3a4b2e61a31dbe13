"""Batch jobs that read from a `Store` and write to an output directory.

Jobs never modify their input and publish their tables together once all are complete. They are idempotent, so
an interrupted or completed job can safely be rerun.
"""
