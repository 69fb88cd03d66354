"""Data quality: checks, the audit log, profiling and reconciliation."""
