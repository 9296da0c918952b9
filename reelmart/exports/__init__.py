"""Export keyed JSON documents, messages and CSV files to downstream systems."""
