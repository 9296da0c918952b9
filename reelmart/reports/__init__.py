"""Predefined queries over the marts: leaderboards, lookups and dashboard panels."""
