"""Structured Streaming jobs over the review feed and the partner file landing log."""
