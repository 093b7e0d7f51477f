"""Structured Streaming jobs that process incoming files, scans and messages."""
