"""Build DataFrames from job documents and write their output."""
