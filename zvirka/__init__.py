"""Clean and link messy public records on Spark."""

__version__ = "0.2.0"
