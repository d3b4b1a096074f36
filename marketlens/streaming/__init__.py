"""Structured Streaming jobs that keep result tables current as collected rows arrive."""
