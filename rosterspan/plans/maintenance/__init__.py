"""Jobs that validate and clean the source tables and refresh materialized tables."""
