"""Structured Streaming jobs for the site update and succession link feeds."""
