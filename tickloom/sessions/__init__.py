"""Web session analytics. The data may be heavily skewed by session, user or channel."""
