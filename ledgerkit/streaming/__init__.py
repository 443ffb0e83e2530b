"""Structured Streaming versions of the summary, documents and daily totals."""
