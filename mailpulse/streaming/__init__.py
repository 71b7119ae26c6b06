"""Keeping the aggregates current as contact rows land, with Structured Streaming."""
