"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries depend only on the input tables and never modify them. Reports are lazy plans over raw
history. Jobs run eagerly against a new lakehouse in shared scratch space and return the data they wrote.
"""
