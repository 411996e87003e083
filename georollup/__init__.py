"""PySpark jobs that compute representative hotel prices for a hierarchy of places."""

__version__ = "0.1.0"
