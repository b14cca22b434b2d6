"""Structured Streaming jobs: scoring, answering, upserts and hourly volume."""

__all__ = [
]
