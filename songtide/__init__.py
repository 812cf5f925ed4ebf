"""PySpark jobs for tracking the songs posted in online music communities."""

__version__ = "0.1.0"
