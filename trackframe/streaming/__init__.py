"""Structured Streaming jobs that keep library tables current from the event log."""
