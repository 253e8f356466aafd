"""Structured Streaming versions of the jobs. Late-arriving data is never dropped."""
