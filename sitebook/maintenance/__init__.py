"""Incremental updates and change detection for stored tables between snapshots."""
