"""Stored tables and the ways they are written: append, window replacement, upsert, full refresh, views."""
