"""Structured Streaming jobs over quote events and dropped feed files."""
