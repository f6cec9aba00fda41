"""Structured Streaming jobs that read from landing directories.

None of them sets a watermark: postings can arrive months late, and an id must never be loaded twice.
"""
