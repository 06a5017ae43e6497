"""Data sources and sinks: tables, topics, settings and persisted state."""
