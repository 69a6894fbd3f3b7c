"""Structured Streaming jobs for the rating feed, the lookup log and incoming rating files.

These jobs do not use watermarks, because late-arriving rows must never be dropped.
"""
