"""Spark jobs that build site extracts from the French business register."""

from sitebook.plans.extract import enrich, export_layout
from sitebook.plans.sourcing import SourcingRun
from sitebook.sources.snapshots import Register, Snapshots

__all__ = ["Register", "Snapshots", "SourcingRun", "enrich", "export_layout"]
