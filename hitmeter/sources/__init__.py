"""Readers and writers for input tables, topics, persisted tables and counter stores."""
