"""Spatial analysis of sites relative to district boundaries and to other sites."""
