"""Structured Streaming jobs over fetched feed responses arriving as files."""
