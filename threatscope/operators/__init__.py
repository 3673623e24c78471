"""Lazy DataFrame operators over network logs."""
