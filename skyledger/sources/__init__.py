"""Data sources and sinks: input tables, topics and the weather store."""
