"""Structured Streaming jobs that incrementally update tables as raw rows arrive."""
