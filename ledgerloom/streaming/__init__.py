"""Structured Streaming versions of the posting flow and of the mapping watch."""
