"""Filmmaker collaboration networks: connected components, shortest paths and PageRank."""
