"""Structured Streaming jobs over arriving loan-month rows."""
