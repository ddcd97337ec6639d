"""Idempotent writers for history tables, keyed tables, CSV feeds and JSON reports."""
