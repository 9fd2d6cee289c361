"""Readers that turn tables, CSV files, well-known text and shapefiles into typed rows."""
