"""Compute sentiment features per trading session from financial news feeds with Apache Spark."""

__version__ = "0.1.0"
