"""Structured Streaming jobs that keep the raw and staged tables current."""
