"""Build hospital quality scorecards from raw CSV feeds with Apache Spark."""

__version__ = "0.1.0"
