"""Structured Streaming jobs that incrementally update results from the transaction and interaction feeds."""
