"""Interval algebra and crew standby planning on Spark DataFrames."""
