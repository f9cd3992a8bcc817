"""Continuous ingestion of landed readings and a continuously updated weekly rollup."""

__all__ = []
