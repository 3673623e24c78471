"""Threat analytics over network security logs, built on Spark DataFrames.

Operators are lazy ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``: signature flags, port-scan and brute-force detectors,
traffic reports, threat timelines, serving-store cells and streaming variants.
"""

__version__ = "0.1.0"
