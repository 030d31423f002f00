"""Incremental consumption of panel update deliveries with Structured Streaming."""
