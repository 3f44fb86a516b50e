"""Scans, text parsing and sinks."""
