"""Structured Streaming jobs over delivered files and landing sales records."""
