"""Structured Streaming jobs for the change topic and the feed."""
