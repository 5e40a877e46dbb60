"""Schemas, readers and writers: input tables, the topic, stored tables and scratch space."""
