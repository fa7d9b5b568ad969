"""Reports: DataFrame transformations that do not modify any table.

Each has a ``run_*`` wrapper that applies it to a folder of exported tables.
"""
