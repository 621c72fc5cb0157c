"""Sinks that write to a warehouse directory, an SQL database or files in the source formats."""
