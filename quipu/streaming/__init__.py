"""Structured Streaming: the loan table and its exactly-once publisher,
stream sources and writers, and live aggregates over a table read as a
stream."""
