"""Data quality checks for loaded tables: column profiles, key violations, invalid bars and freshness."""
