"""Sales analytics on Spark for heavily skewed data."""

__version__ = "0.1.0"
