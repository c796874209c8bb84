"""Run job definitions as streaming queries that process files as they arrive."""
