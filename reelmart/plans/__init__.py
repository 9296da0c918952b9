"""Multi-table orchestration: the full warehouse refresh and tables derived on demand."""
