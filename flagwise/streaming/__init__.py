"""Structured Streaming versions of the audit: restartable, exactly-once outputs."""
