"""Declared schemas, readers and writers for the job tables."""
