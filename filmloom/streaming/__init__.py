"""Structured Streaming jobs that update warehouse tables exactly once, without dropping late data.

Each job takes streaming DataFrames and returns the started query. By default it processes all
available data and stops; pass a trigger such as ``processingTime="1 minute"`` to keep it running.
"""
