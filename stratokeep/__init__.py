"""Spark jobs that plan recovery and maintenance of cloud infrastructure from its raw tables."""

__version__ = "0.1.0"
