"""Structured Streaming jobs that maintain exact results regardless of how late data arrives."""
