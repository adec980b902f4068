"""Structured Streaming jobs over the order table and the event stream."""
