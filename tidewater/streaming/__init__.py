"""Structured Streaming: windowed aggregates, exactly-once sinks and run helpers."""
