"""Reusable DataFrame operators: deduplication, surrogate keys, key lookups, constraint checks."""
