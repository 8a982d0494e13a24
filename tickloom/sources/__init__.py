"""Readers and decoders for external data: JSON series, columnar batches and staged CSV files."""
