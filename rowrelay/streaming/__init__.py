"""Structured Streaming services that update stored tables with one commit per micro-batch."""
