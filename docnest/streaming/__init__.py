"""Structured Streaming jobs over the enrollments table read as a stream."""

__all__ = [
]
