"""Structured Streaming variants of the latest-reading, document and log jobs."""
