"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Each function returns a ``DataStreamWriter``: choose a trigger and call ``start()``. Every job
produces the same final table regardless of micro-batch boundaries and restarts.
"""
