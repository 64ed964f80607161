"""Structured Streaming jobs over lap-timing files."""
