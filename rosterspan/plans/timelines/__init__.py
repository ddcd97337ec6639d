"""Queries over the full activity and duty history, based on current record versions."""
