"""Batch jobs that execute plans and write their results. Every job is safe to rerun."""
