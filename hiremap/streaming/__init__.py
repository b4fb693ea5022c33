"""Incremental loads with Structured Streaming over landed offer files."""
