"""Structured Streaming jobs that publish one snapshot per micro-batch."""
