"""Forecast business establishments by postal area and region with Spark."""

__version__ = "0.1.0"
