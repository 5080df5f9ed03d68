"""Reusable DataFrame operators: preparation, metrics, KS tests, running sums, records, history."""
