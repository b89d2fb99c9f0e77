"""Data quality checks, screening, audits and profiling for the feeds."""
