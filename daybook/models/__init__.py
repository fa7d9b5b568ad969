"""Models trained on event data. Training runs in Spark; only coefficients are collected.

Each model has a ``run_*`` entry point that applies it to a folder of exported tables.
"""
