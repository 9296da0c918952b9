"""Typed, deduplicated staging tables built from the raw catalogue dumps and the diary export."""
