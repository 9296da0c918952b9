"""Spark ML models that predict ratings for unrated titles."""
