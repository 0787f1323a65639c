"""Structured Streaming: the three-store job and the live view."""
