"""Geospatial analysis of incidents."""
