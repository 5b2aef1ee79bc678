"""Incremental (Structured Streaming) forms of the commit and star counts."""
