"""Data sources and sinks: input tables, landing files and the lakehouse."""
