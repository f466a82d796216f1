"""Data sources and sinks: CSV exports, topics, stores and tables."""
