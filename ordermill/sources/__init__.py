"""Data sources and sinks: stored tables, the catalog, databases, files and generators."""
