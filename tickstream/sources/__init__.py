"""Sources: topic readers and the HTTP snapshot data source."""

from tickstream.sources.topics import read_table, read_topic, write_topic

__all__ = ["read_table", "read_topic", "write_topic"]
