"""Structured Streaming: sinks for decoded quotes and stateful streaming jobs."""
