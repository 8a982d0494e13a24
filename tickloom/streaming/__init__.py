"""Structured Streaming jobs.

Late rows must never be dropped, so there are no watermarks and Spark's state store could never evict a key.
State that grows with the data is therefore kept in the target tables, and each micro-batch is merged using
logic that is independent of arrival order. Every job returns its running ``StreamingQuery``.
"""
