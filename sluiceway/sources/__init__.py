"""Data sources and sinks: tables, topics, text files, databases and persisted state."""
