"""Structured Streaming jobs: page files loaded as they arrive."""

__all__ = []
