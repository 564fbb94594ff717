"""Structured Streaming forms of the write-time rules and live counters."""
