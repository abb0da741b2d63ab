"""Readers and parsers for pings, the location log and uploaded track files."""
