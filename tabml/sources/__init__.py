"""Declared schemas and readers and writers for stored tables."""
