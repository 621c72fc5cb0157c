"""Batch jobs that load tables. Each can be rerun after an interruption."""
