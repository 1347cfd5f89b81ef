"""Incremental versions of the queries: Structured Streaming jobs that keep stored tables current."""
