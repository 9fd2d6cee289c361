"""Persisted tables that are updated incrementally from streaming or batch input."""
