"""Readers for dump files, diary exports and raw tables."""
