"""Batch jobs and per-query runs over a folder of landed tables."""
