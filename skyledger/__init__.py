"""Spark jobs for airport weather, daily-high temperature markets, flights and host health."""

__version__ = "0.1.0"
