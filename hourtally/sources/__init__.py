"""Readers: the typed request table, raw CSV lines, hour folders, records."""
