"""Windowed queries on Structured Streaming."""
