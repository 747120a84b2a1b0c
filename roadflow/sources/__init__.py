"""Schemas, table readers and the legacy text formats."""
