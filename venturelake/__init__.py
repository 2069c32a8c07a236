"""A Spark warehouse for startup, investor and stock-market data."""

__version__ = "0.1.0"
