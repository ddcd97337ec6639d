"""Resample a corpus to match target token shares by domain and source."""
