"""Readers and writers: log schema, raw CSV lines, topic records, Parquet views."""
