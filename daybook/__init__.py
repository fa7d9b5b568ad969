"""Product analytics on PySpark for app events that arrive up to 30 days late."""

__version__ = "0.1.0"
