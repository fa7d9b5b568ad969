"""Data quality reports for the deliveries, the stores and the published tables."""
