"""Sinks for writing job output."""
