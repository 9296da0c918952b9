"""Ingest a folder of arbitrary TSV files as typed JSON documents or messages."""
