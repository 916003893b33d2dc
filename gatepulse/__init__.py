"""PySpark streaming and batch analytics for temperature gates, meters and other event feeds."""

__version__ = "0.2.0"
