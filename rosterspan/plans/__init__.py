"""Jobs composed from the operators.

Each subpackage has DataFrame transformations grouped by topic, a ``queries`` module that applies them to the
source tables in a directory, and a ``sql`` directory with reference queries for testing.
"""
