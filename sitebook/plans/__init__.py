"""Extract pipeline that builds and exports an enriched site table from the three snapshots."""
