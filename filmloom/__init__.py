"""Clean, reconcile, profile and load film catalogues and their ratings on Spark."""

__version__ = "0.1.0"
