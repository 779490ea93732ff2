"""Structured Streaming jobs that keep staging, the fact and the marts current."""
