"""Structured Streaming jobs: the landing loader and stream-side reports."""
