"""Structured Streaming detectors and views over the log topic."""
