"""Spatial joins and searches over planar points and polygons."""
