"""Structured Streaming versions of the reports, over log lines as they arrive."""
