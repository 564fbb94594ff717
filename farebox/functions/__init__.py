"""Column-level building blocks: geography, local time and text cleanup."""
