"""Batch jobs that read landed data or tables, validate the input, and publish warehouse tables."""
