"""Multi-touch attribution and marketing ROI on Apache Spark."""

__version__ = "0.1.0"
