"""Structured Streaming jobs: the hourly feeds and the subscriber file drop as streams."""
