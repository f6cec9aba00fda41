"""Load messy CSV exports and JSON feeds into a star schema with PySpark, and report on it."""

__version__ = "0.1.0"
