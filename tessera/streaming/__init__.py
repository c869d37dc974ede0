"""Structured Streaming versions of the post jobs: deduplication, keyword sentiment, hourly counts."""
