"""Fixtures shared with the other library tests."""

from tests.conftest import odd, sf001, sf01, spark  # re-exported fixtures

__all__ = ["spark", "sf001", "sf01", "odd"]
