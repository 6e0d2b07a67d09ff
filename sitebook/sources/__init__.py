"""Readers for the register's snapshots, the district label files and the district atlas."""
