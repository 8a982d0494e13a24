"""Domain-independent DataFrame operators, all designed to tolerate a heavily skewed key."""
