"""Descriptive reports that provide the data for charts and maps of the panel."""
