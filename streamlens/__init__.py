"""Analytics for web access logs and short posts, on stored tables and live streams."""

__version__ = "0.1.0"
