"""Barsmith: builds a golden copy of end-of-day market data from multiple vendor feeds on Spark."""

__version__ = "0.1.0"
