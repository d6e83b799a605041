"""Data sources and sinks: panel tables, CSV exports, report folders and persisted tables."""
