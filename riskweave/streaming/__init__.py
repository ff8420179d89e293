"""Structured Streaming jobs: applications, token lines and history loads processed as they arrive."""
