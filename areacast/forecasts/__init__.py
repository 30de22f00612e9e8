"""Forecast outputs: long-range projections, regional time series, map feeds and error reports."""
