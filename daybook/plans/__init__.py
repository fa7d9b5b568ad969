"""End-to-end dry runs of the jobs on a working copy of exported tables.

Each ``run_*`` function takes a session and an export folder, recreates the production table layout
under ``spark.checkpoint.dir``, runs the real job there and returns its output. Use them to test a
change or a recovery without touching the live tables.
"""
