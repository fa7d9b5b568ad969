"""Batch jobs that modify tables. Each commits atomically and is safe to rerun if interrupted."""
