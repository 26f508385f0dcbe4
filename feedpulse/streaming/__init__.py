"""Structured Streaming versions of the fifteen-minute metrics and alerts."""
