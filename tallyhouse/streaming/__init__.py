"""Structured Streaming jobs that update results incrementally as feed data arrives."""
