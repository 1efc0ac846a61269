"""Data quality checks, audits and profiling for each warehouse layer."""
