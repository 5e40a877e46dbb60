"""Batch jobs that load, merge, rebuild and repair the warehouse."""
