"""Readers for the source tables and for incoming JSON and CSV files."""
