"""Structured Streaming versions of the zone check and the box event counts."""
