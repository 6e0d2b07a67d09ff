"""Record linkage for businesses: duplicates, relocations, takeovers and groups."""
