"""Structured Streaming jobs and the per-vehicle streaming state of the live monitor."""
