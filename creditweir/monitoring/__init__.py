"""Monitoring reports for event pipeline health and data quality."""
