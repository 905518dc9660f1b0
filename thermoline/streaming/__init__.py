"""Structured Streaming jobs over landings arriving as files."""
