"""Jobs that store and publish the daily results: history tables, JSON reports and CSV feeds."""
