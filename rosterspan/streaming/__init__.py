"""Structured Streaming jobs that incrementally maintain a materialized result.

Late data is never dropped, so there are no watermarks, and state grows with the number of keys.
Batch boundaries, arrival order and restarts never change a job's final result.
"""
