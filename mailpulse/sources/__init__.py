"""Scans, sinks and the column mapping of contact sources."""
