"""Generic DataFrame operators over keys and time, with no crew-specific logic.

Each operator assumes that keys may be heavily skewed and documents how it handles skew. Temporary columns
are prefixed with an underscore; input columns should not use that prefix.
"""
