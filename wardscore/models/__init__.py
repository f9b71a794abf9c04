"""Spark ML models built on the curated and serving tables."""
