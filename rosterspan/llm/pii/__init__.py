"""Redaction of personally identifiable information (PII) and terms that could enable re-identification."""
