"""Structured Streaming jobs over the event topic and landing folders."""
