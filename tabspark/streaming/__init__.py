"""Structured Streaming jobs over the revision feed and the trial log."""
