"""Spark jobs that turn stored listing pages into clean tables, reports and models."""

__version__ = "0.1.0"
