"""Data sources and sinks: line readers, record layouts, text sinks and persisted tables."""
