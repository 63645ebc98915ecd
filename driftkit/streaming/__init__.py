"""Streaming jobs over data that keeps arriving."""
