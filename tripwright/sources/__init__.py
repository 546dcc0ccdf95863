"""Readers for landed trip files, their manifest and the lookup seeds."""
